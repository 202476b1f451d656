"""Per-text functions against plain, slow versions of the same definitions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from punchcard.llm import bpe, chat, decontamination, pii, quality, simhash, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
UNIGRAM_FILE = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "\n\n x \t y\n", "don't you'll  we've",
    "x  y", "　 wide 　", "日本語のテキスト", "é \U0001f600\U0001f600 �", "\x1c \x85 z",
    "<|endoftext|>", "a<|endoftext|> b", "12 345 6789", "?!?!'s ''s", "\r\n\r\n  tail  ",
]
mixed_text = st.text(alphabet="ab's 1.\n\t é語<|>\U0001f600 ", max_size=60)


@pytest.fixture(scope="module")
def vocabulary():
    with open(BPE_FILE, encoding="utf-8") as file:
        return bpe.ByteBPE(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BPE_FILE)


def assert_encodes_alike(vocabulary, library, text):
    ids = vocabulary.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_bpe_of_odd_texts(vocabulary, library, text):
    assert_encodes_alike(vocabulary, library, text)


def test_bpe_of_mixed_texts(vocabulary, library):
    @settings(max_examples=400, deadline=None)
    @given(mixed_text)
    def check(text):
        assert_encodes_alike(vocabulary, library, text)

    check()


@pytest.mark.parametrize(
    "letters", ["a", "ab", "theringanion", "0123456789", "é語", "!?'.", " ", "\n ", "a1'é!", "\U0001f600e"]
)
def test_bpe_of_long_unsplit_texts(vocabulary, library, letters):
    draw = random.Random(letters)
    for length in (1_999, 2_001, 4_000, 9_001):
        text = "".join(draw.choices(letters, k=length))
        assert_encodes_alike(vocabulary, library, text)
        assert_encodes_alike(vocabulary, library, f"so {text}<|endoftext|>{text} end")


def test_joining_grows_the_window_until_both_sides_agree(vocabulary):
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices("aehinrst", k=draw.randint(2, 120)))
        cut = draw.randint(1, len(text) - 1)
        left, right = (vocabulary.library.encode_ordinary(t) for t in (text[:cut], text[cut:]))
        assert vocabulary.join(left, right) == vocabulary.library.encode_ordinary(text)


@pytest.fixture(scope="module")
def counter():
    return token_counts.UnigramCounter(token_counts.load_pieces(UNIGRAM_FILE))


def test_unigram_counts_equal_the_tokenizer(counter):
    """Against a tokenizer with the same pieces, ties and unknown letters included."""
    model = sentencepiece.SentencePieceProcessor(model_file=UNIGRAM_FILE)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    # Pieces that the counter leaves out score as low as its lowest.
    lowest = min(score for _, score in pieces)
    pieces = [(p, s if i > 258 else lowest) for i, (p, s) in enumerate(pieces)]
    library = Tokenizer(models.Unigram(pieces, 0, True))

    def expected(text):
        marked = token_counts.SPACE + text.replace(" ", token_counts.SPACE) if text else ""
        return len(library.encode(marked, add_special_tokens=False).ids)

    for text in ODD_TEXTS:
        if "<" not in text:
            assert counter.count(text) == expected(text), text

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="abehinrst .,'1é語\U0001f600\n", max_size=80))
    def check(text):
        assert counter.count(text) == expected(text)

    check()


def test_unigram_count_of_a_long_word(counter):
    word = "abcdefgh" * 5_000
    assert counter.count(word) == counter.count_word(token_counts.SPACE + word) > 5_000


# Made-up personal data in all shapes, valid and not.
SAMPLES = [
    "jo.doe+x@mail.example.com", "a@b.c_d@e.f", "x@y", "@a.b", "a@@b.c", "10.0.0.255", "1.2.3.256",
    "1.2.3.4.5.6.7.8", "0001.02.3.4", "4539 1488 0343 6467", "4539-1488-0343-6468", "45391488034364670",
    "+49 (0)30 1234-5678", "+1 2", "++44 20 7946 0958", "+" + "1" * 16, "+12345678(",
]


def plain_spans(text):
    def digits(value):
        return [int(c) for c in value if c in "0123456789"]

    def luhn(value):
        d = digits(value)[::-1]
        return sum(d[::2]) + sum(sum(map(int, str(2 * x))) for x in d[1::2])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) < 256),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(v) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, valid) in rules.items()
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]


def base_spans(text):
    return [(k, a, b) for k, a, b, _ in pii.find_spans(text) if k in pii.BASE_KINDS]


def test_personal_data_equals_plain_patterns():
    draw = random.Random(3)
    for _ in range(3_000):
        text = draw.choice(["", " ", ".", "é"]).join(draw.choices(SAMPLES, k=draw.randint(1, 4)))
        assert base_spans(text) == plain_spans(text), text

    @settings(max_examples=500, deadline=None)
    @given(st.text(alphabet="a1.@+-_ (2", max_size=40))
    def check(text):
        assert base_spans(text) == plain_spans(text)

    check()


def test_personal_data_beyond_the_base_kinds():
    # Made-up numbers; the first account number has valid check digits.
    text = "IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00; SSN 078-05-1120."
    assert [text[a:b] for k, a, b, _ in pii.find_spans(text) if k == "iban"] == [
        "DE89 3704 0044 0532 0130 00"
    ]
    assert ("national_id", text.index("078"), text.index("078") + 11) in {
        s[:3] for s in pii.find_spans(text)
    }
    assert not pii.find_spans("part 078-05-1120")


@pytest.mark.parametrize(
    ("kind", "value", "telling", "other"),
    [
        ("national_id", "078-05-1120", "Her SSN is", "Order part"),
        ("birth_date", "1984-02-29", "Date of birth:", "Delivered on"),
    ],
)
def test_words_nearby_decide_what_a_number_is(kind, value, telling, other):
    """Made-up sentences; spans of the base kinds are the same in both."""
    found = {w: pii.find_spans(f"{w} {value}, from 10.0.0.1") for w in (telling, other)}
    assert (kind, len(telling) + 1, len(telling) + 1 + len(value)) in {s[:3] for s in found[telling]}
    assert [s[0] for s in found[other]] == ["ip"]
    assert not pii.find_spans("Date of birth: 1983-02-29 or 1983-13-01")


@pytest.mark.parametrize(
    ("number", "after"),
    [
        ("DE89370400440532013000", " BIC COBADEFFXXX"), ("GB82 WEST 1234 5698 7654 32", " EUR 500"),
        ("DE89 3704 0044 0532 0130 00", " I said"), ("DE89370400440532013000", " 12"),
        ("DE89370400440532013000", ""),
    ],
)
def test_bank_accounts_end_where_the_number_does(number, after):
    """Published example numbers in made-up sentences."""
    text = f"Pay {number}{after} GB82WEST12345698765432 NOW"
    found = [text[a:b] for k, a, b, _ in pii.find_spans(text) if k == "iban"]
    assert found == [number, "GB82WEST12345698765432"]


def test_masking_joins_overlapping_spans():
    text = "a@b.cd 10.0.0.1 z"
    assert pii.mask(text, pii.find_spans(text)) == "[EMAIL] [IP] z"
    assert pii.mask("0123456789", [("x", 1, 4, 1.0), ("y", 2, 6, 1.0)]) == "0[X]6789"
    assert pii.mask("clean", []) == "clean"


def plain_fingerprint(text, n=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD_TEXTS, "One TWO three Four", "É a b É a b", "a b c d e f g"])
def test_fingerprints_equal_the_plain_vote(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_bk_tree_finds_all_neighbours():
    draw = random.Random(1)
    values = [draw.getrandbits(4) << 61 | draw.getrandbits(3) for _ in range(200)]
    values = list({v - 2**64 if v >> 63 else v % 2**63 for v in values})
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values:
        near = {w for w in values if bin((v ^ w) % 2**64).count("1") <= 2}
        assert set(tree.within(v, 2)) == near


def test_contamination_equals_plain_windows():
    draw = random.Random(8)
    for _ in range(400):
        make = lambda n: "".join(w + draw.choice([" ", ", ", "\n"]) for w in draw.choices(["a", "B", "é1"], k=n))
        items = [(str(i), make(draw.choice([0, 1, 4, 12, 14]))) for i in range(4)]
        text = make(draw.randint(0, 40))
        words = [w.lower() for w in decontamination.WORD.findall(text)]
        hit, ids = set(), set()
        for item, item_text in items:
            w = [x.lower() for x in decontamination.WORD.findall(item_text)]
            size = min(10, len(w))
            for window in (w[i : i + size] for i in range(len(w) - size + 1) if size):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == window:
                        hit |= set(range(at, at + size))
                        ids.add(item)
        whole = decontamination.scan(decontamination.Windows(items), text)
        n_words, found, runs = whole
        n_hit = sum(b - a for a, b in zip(runs[::2], runs[1::2], strict=True))
        assert (n_words, n_hit, found) == (len(words), len(hit), sorted(ids))
        _, some, part = decontamination.scan(decontamination.Windows(items[:1]), text)
        assert decontamination.scan(decontamination.Windows(items[1:]), text, some, part) == whole
        spans = decontamination.original_spans(text, runs)
        inside = [w for a, b in spans for w in decontamination.WORD.findall(text[a:b])]
        assert len(inside) == len(hit)


def test_quality_counts_equal_plain_counts():
    draw = random.Random(9)
    for _ in range(500):
        text = "".join(draw.choices(["a ", "B ", "é# ", "\n", "\x0b", "a b a b\n", " "], k=draw.randint(0, 30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.text_counts(text)[:5] == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )


def test_tolerated_failures_are_the_exact_binomial_bound():
    for n, risk, error in ((0, 0.1, 0.05), (20, 0.2, 0.05), (900, 0.01, 0.01), (5_000, 0.004, 0.0025)):
        k = quality.tolerated(n, risk, error)
        chance = lambda k: sum(
            math.comb(n, i) * risk**i * (1 - risk) ** (n - i) for i in range(k + 1)
        )
        assert chance(k) <= error < chance(k + 1)


@pytest.mark.parametrize("text", ["<|end|>", "<\\|end|>", "<\\\\|", "a<b|c", "<|role|>x<|text|>", "\\", ""])
def test_control_strings_are_escaped_reversibly(text):
    rendered, _ = chat.render([("user", text), ("assistant", text)])
    assert [tuple(map(chat.unescape, t)) for t in chat.TURN.findall(rendered)] == [
        ("user", text), ("assistant", text),
    ]
