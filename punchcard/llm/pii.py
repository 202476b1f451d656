"""Finding and masking personal data in texts.

Three steps per text. Regular expressions propose spans; validators confirm
them (Luhn for payment cards, mod-97 for bank account numbers, value ranges
for network addresses, digit counts for phones, the calendar for dates); words near a
span adjust its score. Addresses, cards and phones in their full form are accepted on
their own. A national id (``123-45-6789``) looks like any other number and a birth date
(``1984-02-29``) like any other date, so these count only where words around them say
what they are.

Positions are code points, the end exclusive. A null text has no spans.
"""

from __future__ import annotations

import re
import string
from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import with_computed

# Kinds in the order in which reports list them.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date")
BASE_KINDS = KINDS[:4]

# A quantifier with a second "+" never gives back what it took, which keeps
# the search linear on long runs of digits or letters.
EMAIL_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Where a bank account number may start, with all that could belong to it.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
IBAN_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
# Characters of an account number per country.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK",
            "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL",
            "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR",
            "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
            "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DATE = re.compile(r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])")

ACCEPTED = 0.5
START_SCORE = {
    "email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3,
    "birth_date": 0.3,
}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 48
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip ", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "payment"),
    "phone": ("phone", "call", "mobile", "tel"),
    "iban": ("iban", "bank", "account"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
    "birth_date": ("born on", "birth", "dob"),
}


def passes_luhn(digits: str) -> bool:
    """Whether a digit string ends in its Luhn check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod_97(code: str) -> bool:
    """Whether a bank account number without spaces carries the right check digits."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` outwards."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        if domain := EMAIL_DOMAIN.match(text, at):
            start = at
            while start > floor and text[start - 1] in EMAIL_LOCAL:
                start -= 1
            if start < at:
                found.append((start, domain.end()))
                floor = domain.end()
        at = text.find("@", max(at + 1, floor))
    return found


def small_number(part: str) -> bool:
    """Whether a digit string is at most 255."""
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def digit_count(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def on_calendar(value: str) -> bool:
    """Whether a date written as year, month and day exists."""
    year, month, day = map(int, value.split("-"))
    return 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]


def spans(pattern: re.Pattern, text: str, valid) -> list[tuple[int, int]]:
    return [m.span() for m in pattern.finditer(text) if valid(m[0])]


def valid_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def bank_accounts(text: str) -> list[tuple[int, int]]:
    """Non-overlapping bank account numbers, whatever words or numbers follow them.

    Of the ends of words at which the check digits hold, the one that fits the
    country's length counts, or else the last.
    """
    found, floor = [], 0
    for match in IBAN.finditer(text):
        start, upto = match.span(1)
        if start < floor:
            continue
        valid = []
        for end in IBAN_END.finditer(text, start, upto + 1):
            code = text[start : end.start()].replace(" ", "")
            if end.start() <= upto and 15 <= len(code) <= 34 and passes_mod_97(code):
                valid.append((len(code) == IBAN_LENGTHS.get(code[:2]), end.start()))
        if valid:
            floor = max(valid)[1]
            found.append((start, floor))
    return found


def score(kind: str, text: str, start: int, end: int) -> float:
    """The kind's own weight, raised if a word nearby names the kind."""
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    return START_SCORE[kind] + CONTEXT_BONUS * any(word in near for word in CONTEXT_WORDS[kind])


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All accepted spans as (kind, start, end, score), by kind and then position."""
    proposed = {
        "email": emails(text),
        "ip": spans(IP, text, lambda v: all(map(small_number, v.split(".")))),
        "card": spans(CARD, text, valid_card),
        "phone": spans(PHONE, text, lambda v: 8 <= digit_count(v) <= 15),
        "iban": bank_accounts(text),
        "national_id": spans(NATIONAL_ID, text, lambda v: True),
        "birth_date": spans(DATE, text, on_calendar),
    }
    scored = (
        (kind, start, end, score(kind, text, start, end))
        for kind in KINDS
        for start, end in proposed[kind]
    )
    return [span for span in scored if span[3] >= ACCEPTED]


def mask(text: str, found: Sequence[tuple[str, int, int, float]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one mark."""
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e, _ in found):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, -end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the personal data of each text as parallel arrays.

    New columns: ``pii_kinds``, ``pii_starts``, ``pii_ends``, ``pii_scores``.
    """

    def compute():
        def columns(texts: list[str]):
            found = [find_spans(t) for t in texts]
            return [[[span[i] for span in row] for row in found] for i in range(4)]

        return columns

    fields = [
        ("pii_kinds", "array<string>"), ("pii_starts", "array<long>"),
        ("pii_ends", "array<long>"), ("pii_scores", "array<double>"),
    ]
    return with_computed(docs, text, fields, compute, keep)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every span in ``text`` masked; a null text stays null."""

    def compute():
        return lambda texts: [[mask(t, find_spans(t)) for t in texts]]

    masked = with_computed(docs, text, [("_masked", "string")], compute)
    return masked.select(
        *(
            F.when(F.col(text).isNotNull(), F.col("_masked")).alias(c) if c == text else F.col(c)
            for c in docs.columns
        )
    )


def span_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and positions of personal data per document.

    ``base_sha256`` digests the spans of the four base kinds written as
    ``kind:start:end`` and joined by commas; ``spans`` lists all of them.
    """
    found = find_personal_data(docs, text, keep=[doc_id])
    written = F.transform(
        F.arrays_zip("pii_kinds", "pii_starts", "pii_ends"),
        lambda s: F.concat_ws(":", s["pii_kinds"], s["pii_starts"], s["pii_ends"]),
    )
    of_kind = lambda kind: F.size(F.filter("pii_kinds", lambda k: k == kind)).cast("long")
    base = F.filter("written", lambda s: F.split_part(s, F.lit(":"), F.lit(1)).isin(*BASE_KINDS))
    return found.withColumn("written", written).select(
        doc_id,
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", "written").alias("spans"),
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[len(BASE_KINDS) :]),
    )
