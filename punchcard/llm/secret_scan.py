"""Secrets in text: known forms, and strings that look too random to be written by people.

Assignments to names such as ``password``, cloud access keys and long hex strings are
found by their form. Keys without a telling form are found by their randomness: a
string in one of the usual encodings (hex, base32, base64) is read as symbols of that
alphabet and put through three tests, which truly random symbols pass:

* chi-squared: every symbol of the alphabet is equally common;
* runs: low and high symbols change places as often as coin tosses do;
* serial correlation: a symbol says nothing about the next one.

Fisher's method joins them into one p-value per string. Keys spread evenly over all
p-values while words, names and paths pile up near zero, so the share of keys among
the strings above a cutoff can be read off the upper half of the p-values. Each
encoding and length has a cutoff of its own, the lowest that keeps the expected share
of false finds within ``max_false``: short strings, on which the tests say little,
need a higher p-value than long ones.

Everything is an expression on columns. A text's offsets come from the lengths of the
pieces between its matches, so no position is searched for twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SHORTEST_VALUE = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"

# Strings put to the tests, in ASCII letters, digits and what the encodings add.
SHORTEST_RANDOM = 20
ENCODED = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST_RANDOM},}}={{0,6}}"

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Strings of similar length share a cutoff: classes grow by half an octave.
LENGTH_CLASSES_PER_OCTAVE = 2
P_BINS = 50

KINDS = ["assign", "access", "hex", "random"]
SPAN = "struct<start:int,kind:int,end:int>"


def running_totals(values: Column, chunk: int = 256) -> Column:
    """The sums of all elements before each one, in time that hardly grows faster than the array."""

    def totals(array: Column, start: Column) -> Column:
        state = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(
            array,
            state,
            lambda s, value: F.struct(
                (s["sum"] + value).alias("sum"), F.array_append(s["before"], s["sum"]).alias("before")
            ),
            lambda s: s["before"],
        )

    zero = F.lit(0)
    chunks = F.transform(
        F.sequence(zero, F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / chunk).cast("int")),
        lambda i: F.slice(values, i * chunk + 1, F.lit(chunk)),
    )
    starts = totals(F.transform(chunks, lambda c: F.aggregate(c, zero, lambda a, b: a + b)), zero)
    return F.flatten(F.zip_with(chunks, starts, totals))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, found), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(found, F.length)
    starts = running_totals(F.zip_with(F.slice(between, 1, F.size(found)), lengths, lambda a, b: a + b))
    spans = F.zip_with(
        starts,
        F.arrays_zip(between.alias("gap"), found.alias("found")),
        lambda before, piece: F.struct(
            (before + piece["gap"]).alias("start"),
            (before + piece["gap"] + F.length(piece["found"])).alias("end"),
            piece["found"].alias("found"),
        ),
    )
    return F.when(text.rlike(pattern), F.slice(spans, 1, F.size(found))).otherwise(
        F.array().cast("array<struct<start:int,end:int,found:string>>")
    )


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds ``z``."""
    # Rational approximation of the error function, right to 1.5e-7.
    factors = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    tail = sum((f * F.pow(t, F.lit(i)) for i, f in enumerate(factors, 1)), F.lit(0.0))
    tail = tail * F.exp(-x * x) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def encoding(found: Column) -> Column:
    """The alphabet a string is written in: the smallest that holds it and has letters."""
    bare = F.rtrim(found, F.lit("="))
    return (
        F.when(~bare.rlike("[A-Za-z]"), None)
        .when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(bare.rlike("^[A-Z2-7]+$"), "base32")
        .otherwise("base64")
    )


def randomness(found: Column, alphabet: str) -> Column:
    """The p-value of the three tests on a string, for the hypothesis that it is random."""
    size = len(alphabet)
    bare = F.translate(F.rtrim(found, F.lit("=")), "-_", "+/")
    written = F.split(F.lower(bare) if alphabet == ALPHABETS["hex"] else bare, "")
    n = F.size(written).cast("double")

    # Equal symbols side by side once sorted; chi-squared by its cube root, which is near normal.
    groups = F.regexp_extract_all(F.array_join(F.array_sort(written), ""), F.lit(r"(.)\1*"), F.lit(0))
    squares = F.aggregate(groups, F.lit(0.0), lambda total, g: total + F.pow(F.length(g), F.lit(2)))
    free = size - 1
    spread = 2 / (9 * free)
    uniform = upper_tail((F.cbrt((size * squares / n - n) / free) - (1 - spread)) / math.sqrt(spread))

    # Symbols as numbers around zero; the next one beside each.
    values = F.transform(
        written, lambda c: F.call_function("instr", F.lit(alphabet), c) - F.lit((size + 1) / 2)
    )
    pairs = F.zip_with(
        F.slice(values, F.lit(1), F.size(written) - 1),
        F.slice(values, F.lit(2), F.size(written) - 1),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
    runs = 2 * upper_tail(F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
    variance = (size**2 - 1) / 12
    serial = 2 * upper_tail(F.abs(products) / (variance * F.sqrt(n - 1)))

    # Fisher: minus the sum of the logarithms follows a gamma law of order three.
    tests = (uniform, runs, serial)
    y = -sum((F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-300))) for p in tests), F.lit(0.0))
    return F.exp(-y) * (1 + y + y * y / 2)


def candidates(text: Column) -> Column:
    """Encoded strings of a text with their class (encoding and length) and p-value."""

    def tested(m: Column) -> Column:
        kind = encoding(m["found"])
        p = F.lit(None).cast("double")
        for name, alphabet in ALPHABETS.items():
            p = F.when(kind == name, randomness(m["found"], alphabet)).otherwise(p)
        octave = F.floor(F.log2(F.length(m["found"])) * LENGTH_CLASSES_PER_OCTAVE)
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.concat_ws("-", kind, octave.cast("string")).alias("stratum"),
            F.floor(F.least(p, F.lit(1 - 1e-9)) * P_BINS).cast("int").alias("bin"),
            F.xxhash64(m["found"]).alias("string"),
        )

    likely = F.filter(matches(text, ENCODED), lambda m: encoding(m["found"]).isNotNull())
    return F.transform(likely, tested)


def learn_cutoffs(found: DataFrame, max_false: float) -> dict[str, int]:
    """For each class the lowest bin of p-values from which on strings count as random.

    ``found`` has the column ``candidates``. Keys fill all bins alike, so those in the
    upper half tell how many there are in all; the others from a bin on are false. A
    string that stands in many texts counts once.
    """
    counts = (
        found.select(F.inline("candidates"))
        .select("stratum", "bin", "string")
        .distinct()
        .groupBy("stratum", "bin")
        .agg(F.count("*").alias("n"))
    )
    from_here = Window.partitionBy("stratum").orderBy(F.desc("bin"))
    whole = Window.partitionBy("stratum")
    keys = 2 * F.sum(F.when(F.col("bin") >= P_BINS // 2, F.col("n")).otherwise(0)).over(whole)
    rated = counts.select(
        "stratum", "bin", F.sum("n").over(from_here).alias("called"), keys.alias("keys")
    )
    real = F.col("keys") * (P_BINS - F.col("bin")) / P_BINS
    # One row per encoding and length class, a few dozen whatever the size of the table.
    cutoffs = (
        rated.where(1 - real / F.col("called") <= max_false)
        .groupBy("stratum")
        .agg(F.min("bin").alias("bin"))
    )
    return {row["stratum"]: row["bin"] for row in cutoffs.collect()}


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    max_false: float = 0.1,
) -> DataFrame:
    """Add ``secrets``, the spans found in every text, as (start, kind, end) in order.

    ``kind`` counts through ``KINDS``; offsets are code points, the end exclusive. Finds
    of different kinds may overlap. A null or empty text has none. Cutoffs are learned
    from all texts of ``docs``, so a string's verdict can depend on the others; repeated
    rows get the same one. ``keep`` names the columns carried along, all but the text by
    default; a column named ``secrets`` gives way.
    """
    kept = [
        c for c in (docs.columns if keep is None else keep)
        if c.lower() != "secrets" and (keep is not None or c != text)
    ]
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(
        matches(whole, ASSIGNMENT),
        lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= SHORTEST_VALUE,
    )
    by_form = [assigned, matches(whole, ACCESS_KEY), matches(whole, HEX_STRING)]

    def spans(kind: int, found: Column) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")),
        )

    found = materialize(
        docs.select(
            *(F.col(c).alias(f"_kept{i}") for i, c in enumerate(kept)),
            F.concat(*(spans(kind, m) for kind, m in enumerate(by_form))).alias("known"),
            candidates(whole).alias("candidates"),
        )
    )
    cutoffs = learn_cutoffs(found, max_false)
    known = F.create_map(*(F.lit(v) for pair in cutoffs.items() for v in pair))
    random = F.filter("candidates", lambda c: c["bin"] >= known[c["stratum"]]) if cutoffs else (
        F.slice("candidates", 1, 0)
    )
    return found.select(
        *(F.col(f"_kept{i}").alias(c) for i, c in enumerate(kept)),
        F.array_sort(F.concat("known", spans(KINDS.index("random"), random))).alias("secrets"),
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")
