"""The reports' counts and digests against plain versions of the same definitions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from punchcard.llm import queries

# Made-up texts and personal data.
TEXTS = {
    1: None, 2: "", 3: "Write to jo@mail.example or 10.0.0.1, card 4539 1488 0343 6467.",
    4: "Which river is the longest of all the rivers in the world today?", 5: "é \U0001f600 <|endoftext|>",
    6: "so: which river is THE longest of all the rivers in the world today, then",
}
TEXTS |= {
    7: " ".join(f"word{i}" for i in range(60)) + "\n" + "one # line |é\n" * 3 + " \n ",
    8: "so so so " * 30, 9: TEXTS[6].upper(),
}
PAGES = {
    3: "<nav>Menu</nav><article><h1>A &amp; B</h1><p>Caf\u00e9   \U0001f600</p></article>",
    4: None, 5: "<p>other</p>", 9: "", 11: "<p>other</p>",
}
ITEMS = {"b": TEXTS[4], "a": "jo mail", "c": None}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in TEXTS.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame(list(ITEMS.items()), "item_id string, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://{i}.example/", html) for i, html in PAGES.items()]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages.write.parquet(f"{folder}/pages.parquet")
    labels = spark.createDataFrame([(7, 1)], "doc_id long, quality long")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(report):
    return {r["doc_id"]: r for r in report.collect()}


def test_personal_data_report(spark, tables):
    got = by_id(queries.personal_data_spans(spark, tables))
    places = [
        (kind, TEXTS[3].index(value), TEXTS[3].index(value) + len(value))
        for kind, value in (("email", "jo@mail.example"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"))
    ]
    written = ",".join(f"{k}:{a}:{b}" for k, a, b in places)
    assert (got[3]["spans"], got[3]["base_sha256"]) == (written, digest(written))
    assert [got[3][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 0]
    assert {row["base_sha256"] for i, row in got.items() if i != 3} == {digest("")}


def test_encoding_report(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.BPE_FILE))
    got = by_id(queries.bpe_round_trip(spark, tables))
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = (i, len(ids), digest(",".join(map(str, ids))), digest(decoded))
        assert tuple(got[i])[:4] == expected


def test_benchmark_report(spark, tables):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = by_id(queries.benchmark_overlap(spark, tables))
    for i, text in TEXTS.items():
        said, hit, items = words(text), set(), set()
        for item, item_text in ITEMS.items():
            asked = words(item_text)
            size = min(10, len(asked))
            for start in range(len(asked) - size + 1 if size else 0):
                for at in range(len(said) - size + 1):
                    if said[at : at + size] == asked[start : start + size]:
                        hit |= set(range(at, at + size))
                        items.add(item)
        expected = (i, len(said), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
        assert tuple(got[i])[:6] == expected
    assert got[6]["n_hit"] == 13


def test_sharding_report(spark, tables):
    got = by_id(queries.shuffled_shards(spark, tables))
    for i, text in TEXTS.items():
        raw = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    assert len({r["shard"] for r in got.values()}) == len(TEXTS)
    assert {r["slot"] for r in got.values()} == {0}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_fingerprint(text):
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_report(spark, tables):
    marks = {i: plain_fingerprint(text) for i, text in TEXTS.items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            near = [b for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2]
            group[a] = min(group[b] for b in near)
    got = by_id(queries.near_duplicate_groups(spark, tables))
    assert {i: tuple(r)[:3] for i, r in got.items()} == {
        i: (i, f"{marks[i]:016x}", group[i]) for i in marks
    }
    assert (group[2], group[9]) == (1, 6)


def test_quality_report(spark, tables):
    got = by_id(queries.document_quality(spark, tables))
    for i, text in TEXTS.items():
        words, lines = split(text), [line for line in (text or "").split("\n") if split(line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)))
        # One labelled document proves no cutoff, so the base rules alone decide.
        assert tuple(got[i])[:8] == (*expected, len(repeated), failed, not failed)
    assert [i for i, r in got.items() if r["kept"]] == [7]
    assert got[7]["n_dup_lines"] == 2


def test_archive_report(spark, tables):
    got = {r["page_id"]: r.asDict() for r in queries.archived_pages(spark, tables).collect()}
    raw = {i: (html or "").encode() for i, html in PAGES.items()}
    for i, payload in raw.items():
        first = min(other for other in raw if raw[other] == payload)
        assert got[i] == got[i] | {
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if i == first else "revisit",
            "refers_to": None if i == first else first,
        }
    assert len(got) == len(raw)


def test_main_text_report(spark, tables):
    got = {r["page_id"]: tuple(r)[1:4] for r in queries.page_main_text(spark, tables).collect()}
    texts = {3: "A & B\nCaf\u00e9 \U0001f600", 4: "", 5: "other", 9: "", 11: "other"}
    assert got == {i: (f"http://{i}.example/", text, len(text)) for i, text in texts.items()}
