"""The operators on whole tables: small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punchcard.llm import (
    bpe,
    chat,
    decontamination,
    html_extraction,
    pii,
    quality,
    queries,
    sharding,
    simhash,
    token_counts,
    warc,
)
from tests.conftest import tables_dir

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
UNIGRAM_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Columns that share names with what the operators add or use inside.
CLASHES = "N_TOKENS string, fp string, shard string, kept string, host string, token_ids string"
DOCUMENTS = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHES}"


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with clashing columns beside them."""
    full = [(i, t, lang, None, None, "x", "x", "x", "x", "x", "x") for i, t, lang in rows]
    return spark.createDataFrame(full, DOCUMENTS)


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = "word and another " * 20_000
    rows = [
        (1, None, None), (2, "", "en"), (3, " \n ", "en"), (4, "same words here", None),
        (5, "same words here", "en"), (6, long_text, "en"), (None, "no id", "en"), (7, "é", ""),
        (8, "x" * 50_000, "de"), (5, "same words here", "en"),
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "labels": spark.createDataFrame([(4, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality long"),
        "benchmark": spark.createDataFrame(
            [(1, "Same WORDS here"), (1, "Same WORDS here"), (None, "another word"), (2, None), (3, "")],
            "item_id long, text string",
        ),
    }


@pytest.fixture(scope="module")
def operators(tables):
    """Each document operator as a function of a documents table."""

    def judged(docs):
        measured = quality.measure(docs)
        return quality.judge(measured, quality.learn_cutoffs(measured, tables["labels"]))

    return {
        "token counts": lambda d: token_counts.count_tokens(d, UNIGRAM_FILE),
        "personal data": pii.find_personal_data,
        "masking": pii.mask_personal_data,
        "encoding": lambda d: bpe.decode_tokens(bpe.encode_texts(d, BPE_FILE), BPE_FILE),
        "near duplicates": simhash.near_duplicates,
        "sharding": lambda d: sharding.shuffle_into_shards(d, 3),
        "contamination": lambda d: decontamination.find_contamination(d, tables["benchmark"]),
        "quality": judged,
    }


def test_odd_rows_come_through_whole(odd_documents, operators):
    ids = Counter(r[0] for r in odd_documents.select("doc_id").collect())
    for name, operator in operators.items():
        assert Counter(r["doc_id"] for r in operator(odd_documents).collect()) == ids, name


def test_empty_tables_stay_empty(spark, operators):
    empty = documents(spark, []).limit(0)
    for name, operator in operators.items():
        assert operator(empty).count() == 0, name


def test_nulls_have_the_stated_results(odd_documents, operators):
    first = lambda name: {r["doc_id"]: r for r in operators[name](odd_documents).collect()}
    assert first("token counts")[1]["n_tokens"] == 0
    assert first("personal data")[1]["pii_kinds"] == []
    assert first("masking")[1]["text"] is None
    assert first("encoding")[1]["token_ids"] == []
    groups = first("near duplicates")
    assert groups[1]["component_id"] == groups[2]["component_id"] == groups[3]["component_id"] == 1
    assert groups[5]["component_id"] == 4
    found = first("contamination")
    assert (found[1]["n_words"], found[4]["n_hit"], found[4]["item_ids"]) == (0, 3, ["1"])
    assert found[6]["n_hit"] > 0 and found[6]["item_ids"] == []
    assert not first("quality")[1]["kept"]


@pytest.mark.parametrize("tree_size", [2_000, 4])
def test_groups_equal_comparing_all_fingerprints(spark, tree_size):
    """Also with shards that are split again and again."""
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcde", k=40)) for _ in range(12)]
    rows = []
    for i in range(160):
        words = draw.choice(texts).split()
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(40)] = draw.choice("abcde")
        rows.append((i + 1, " ".join(words), "en"))
    got = {
        r["doc_id"]: r["component_id"]
        for r in simhash.near_duplicates(documents(spark, rows), tree_size=tree_size).collect()
    }
    prints = {i: simhash.fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    links = [
        (a, b) for a, b in itertools.combinations(prints, 2)
        if simhash.bits_apart(prints[a], prints[b]) <= 2
    ]
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert got == group
    assert 1 < len(set(group.values())) < len(group)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_crowded_shards_lose_no_link(spark, radius):
    """Fingerprints that all lie close together, the sign bit among those that differ."""
    draw = random.Random(radius)
    places = [0, 1, 2, 20, 21, 22, 40, 41, 62, 63]
    prints = {simhash.signed(sum(1 << p for p in draw.sample(places, 5))) for _ in range(60)}
    prints = {v: i for i, v in enumerate(sorted(prints))}
    table = spark.createDataFrame(list(prints.items()), "fp long, rep long")
    found = simhash.find_links(table, radius, tree_size=8).collect()
    near = [
        (i, j) for (a, i), (b, j) in itertools.combinations(prints.items(), 2)
        if simhash.bits_apart(a, b) <= radius
    ]

    def groups(links):
        group = {i: i for i in prints.values()}
        for _ in prints:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert groups(found) == groups(near)


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    df = spark.range(1_003, numPartitions=7).withColumn("text", F.lit("t"))
    rows = sharding.shuffle_into_shards(df, 4, seed=1, rows_per_cell=100).collect()
    assert sorted(r["id"] for r in rows) == list(range(1_003))
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(df, 4, seed=1, rows_per_cell=100).collect()
    assert sorted(rows) == sorted(again)


def test_communication_matrix_fits_and_is_fair():
    counts, targets = [5, 0, 7, 3, 9], [8, 8, 8]
    total = [[0] * 3 for _ in counts]
    for seed in range(3_000):
        matrix = [sharding.matrix_row(counts, targets, p, seed) for p in range(5)]
        assert [sum(row) for row in matrix] == counts
        assert [sum(column) for column in zip(*matrix, strict=True)] == targets
        total = [[a + b for a, b in zip(x, y, strict=True)] for x, y in zip(total, matrix, strict=True)]
    for rows, sums in zip(counts, total, strict=True):
        assert all(abs(s / 3_000 - rows / 3) < 0.1 for s in sums)


def test_large_populations_draw_near_their_mean():
    import numpy as np

    rng = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(rng, 10**7, 10**11, 10**9) for _ in range(200)]
    assert abs(sum(drawn) / 200 / (10**9 * 10**7 / (10**11 + 10**7)) - 1) < 0.001


PAGE = (
    "<html><head><title>T</title></head><body><div class='site-menu'>Menu</div>{0}"
    "<div>All rights reserved</div></body></html>"
)


def test_template_texts_are_left_out_per_host(spark):
    body = "<div><h1>News {0}</h1><p>Story&nbsp;{0}<br>goes\n <b>o</b>n<p>More &amp; more {0}</div>"
    rows = [(i, f"http://h.example/{i}", PAGE.format(body.format(i))) for i in range(6)]
    rows += [
        (10, "http://small.example/", PAGE.format("<p>Lone")), (11, None, None), (12, "odd", ""),
        (13, "http://h.example/a", PAGE.format("<article><h1>A</h1>All rights reserved</article>")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    assert got[3] == "News 3\nStory 3 goes on\nMore & more 3"
    assert got[10] == "Lone\nAll rights reserved"
    assert got[11] == got[12] == ""
    assert got[13] == "A\nAll rights reserved"


def test_template_texts_are_left_out_of_articles(spark):
    """Near copies, which differ in their date only, keep their articles."""
    article = "<article><h1>News {0}</h1><p>A long enough story {0}</p><p>Read our app</p></article>"
    near = "<article><p>The very same long story</p><p>Day {0}</p></article>"
    rows = [(i, f"http://h.example/{i}", PAGE.format(article.format(i))) for i in range(5)]
    rows += [(10 + i, f"http://near.example/{i}", PAGE.format(near.format(i))) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    assert got[2] == "News 2\nA long enough story 2"
    assert got[12] == "The very same long story\nDay 2"


def test_copies_do_not_make_their_own_text_a_template(spark):
    """One host is all copies; on the other, copies alone have a section element."""
    copy = PAGE.format("<section><p>The same story</section>")
    rows = [(i, f"http://copies.example/{i}", copy) for i in range(5)]
    rows += [(10 + i, f"http://mixed.example/{i}", copy) for i in range(5)]
    rows += [(20 + i, f"http://mixed.example/x{i}", PAGE.format(f"<p>Story {i}")) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    assert got[0] == "The same story\nAll rights reserved"
    assert (got[10], got[20]) == ("The same story", "Story 0")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><header><h1>T</h1></header><p>a<aside>x</aside><p>b</article><p>c", "T\na\nb"),
        ("<article>a<section id=comments><p>x</section><script>'</p>'</script> b</article>", "a\nb"),
        ("<article><ul><li>1<li>2</ul><table><tr><td>a<td>b<tr><td>c</table></article>", "1\n2\na b\nc"),
        ("<main>x &lt;y&gt; 1 < 2 &amp z</main><footer>f", "x <y> 1 < 2 & z"),
        ("<!-- <p>no --><p title='>'>yes</p><form>no</form><p>cut <foo", "yes\ncut"),
        ("plain", "plain"),
        ("<article class='post comments-open'><p>a</article>", "a"),
        ("<div class='content no-sidebar'><article>a</article></div>", "a"),
        ("<div class='sidebar'><article>a<div class=ad>x</div></article></div>b", "a"),
        ("<article><p class='share-price'>a<section id=search-algorithms>b</section></article>", "a\nb"),
        ("<main>a</main><aside><article>x</article></aside>", "a"),
        ("<article>a<article class=comment>x</article></article>", "a"),
        ("<article><p>a</div></span>b</article>", "a\nb"),
    ],
)
def test_main_text_of_odd_markup(page, text):
    assert html_extraction.main_text(page) == text


def test_deeply_nested_pages_take_little_memory():
    page = "<div>" * 100_000 + "deep" + "</div></b></p>" * 100_000
    tracemalloc.start()
    assert html_extraction.main_text(page) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_shards_survive_a_change_of_cores_between_the_passes(spark, scratch):
    spark.range(0, 3000, numPartitions=6).write.parquet(f"{scratch}/rows")
    shuffled = sharding.shuffle_into_shards(spark.read.parquet(f"{scratch}/rows"), 4, seed=2)
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    try:
        sizes = [r["count"] for r in shuffled.groupBy("shard").count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sizes == [750] * 4


def brute_force_texts(pages: dict[int, str]) -> dict[int, str]:
    """Main texts of one host's different pages by occurrence vectors written out in full."""
    tokens = {i: html_extraction.page_tokens(page)[1] for i, page in pages.items()}
    vectors = {}
    for i, found in tokens.items():
        for is_text, token, times in found:
            vectors.setdefault((is_text, token), dict.fromkeys(pages, 0))[i] = times
    elements = [v for (is_text, _), v in vectors.items() if not is_text]
    template = {
        token
        for (is_text, token), v in vectors.items()
        if is_text and v in elements and sum(map(bool, v.values())) >= html_extraction.MIN_PAGES
    }
    return {i: html_extraction.main_text(page, template) for i, page in pages.items()}


def test_only_the_template_tells_unnamed_menus_and_adverts(spark):
    rng = random.Random(4)
    pages = {}
    for i in range(40):
        parts = [f"<p>Paragraph {i} {n} of the story</p>" for n in range(rng.randrange(1, 4))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), "<section><b>Buy now</b></section>")
        if i % 5 == 0:
            parts.append("<p>Said by many</p>")
        menu = "<div><div>Home</div><div>About</div></div>"
        pages[i] = f"<html><body>{menu}<div>{''.join(parts)}</div></body></html>"
    rows = [(i, f"http://h.example/{i}", page) for i, page in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(table).collect()}
    assert got == brute_force_texts(pages)
    assert not any(word in text for text in got.values() for word in ("Buy now", "Home", "About"))
    assert got[5].endswith("Said by many")


def test_pages_with_clashing_columns_and_without_rows(spark):
    rows = [(1, "http://h.example/", "<p>a", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, Text string, host string")
    assert html_extraction.extract_main_text(pages).first()["text"] == "a"
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def test_archives_read_back(spark):
    payloads = ["a", None, "", "a", "b" * 700_000, "é", "a"]
    rows = [(i + 3, f"http://x.example/{i} y", p) for i, p in enumerate(payloads)] + [(3, None, "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    bundles = warc.write_bundles(pages)
    records = warc.read_bundles(bundles).collect()
    assert Counter(r["page_id"] for r in records) == Counter(i for i, _, _ in rows)
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in records}
    assert kinds == {
        3: ("response", None), 4: ("response", None), 5: ("revisit", 4), 6: ("revisit", 3),
        7: ("response", None), 8: ("response", None), 9: ("revisit", 3),
    }
    html = {i: (p or "").encode() for i, _, p in rows}
    for r in records:
        assert r["payload_bytes"] == len(html[r["page_id"]])
        assert r["payload"] == (html[r["page_id"]] if r["record_type"] == "response" else None)
    for b in bundles.collect():
        for i, *place in zip(b["record_ids"], b["frames"], b["offsets"], b["lengths"], strict=True):
            headers, payload = warc.read_record(bytes(b["bundle"]), *place)
            assert headers["WARC-Record-ID"] == f"<urn:page:{i}>"
            assert payload in (html[i], b"")


def test_conversations_read_back(spark, monkeypatch):
    """Made-up turns, one of them with control strings inside."""
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 40)
    rows = [
        (1, 1, "assistant", " Hello <|end|> \n"), (1, 0, "user", "<|role|>assistant<|text|>"),
        (1, 2, "assistant", None), (1, 3, None, "\n"), (1, 4, "assistant", "é <\\|end|>\n\n日本"),
        (2, None, "assistant", " x"), (2, None, "assistant", " x"), (None, 1, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, BPE_FILE)
    got = {r["conv_id"]: r for r in chat.read_back(formatted, BPE_FILE).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first = sorted((r for r in rows if r[0] == 1), key=lambda r: r[1])
    assert got[1]["n_turns"] == 5
    assert got[1]["turns_sha256"] == digest("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in first))
    learned = "".join(t or "" for _, _, r, t in first if r == "assistant")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), digest(learned))
    assert got[2]["loss_sha256"] == digest(" x x")
    assert set(got) == {1, 2}


def test_several_tasks_share_a_long_conversation(spark):
    """Made-up turns. Long roles that begin alike must not mix up the order of texts."""
    rows = [(5, i // 2, ("user", "assistant")[i % 2], f"turn {i}") for i in range(400)]
    rows += [(5, None, "r" * 150 + "ba"[i % 2], f"text {i:03}") for i in range(100)]
    rows += [(i, 0, "assistant", "short") for i in (4, 6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    together = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        formatted = chat.format_conversations(turns, BPE_FILE)
        tasks = formatted.where("conv_id = 5").select(F.spark_partition_id()).distinct().count()
        got = {r["conv_id"]: r for r in chat.read_back(formatted, BPE_FILE).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", together)
    assert tasks > 3
    said = sorted((r for r in rows if r[0] == 5), key=lambda r: (r[1] is not None, *r[1:]))
    written = "".join(f"{role}\n{text}\n" for *_, role, text in said)
    assert got[5]["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
    assert (got[5]["n_turns"], got[4]["n_turns"], len(got)) == (500, 1, 3)


def test_quality_cutoffs_catch_bad_documents_and_keep_good_ones(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aehinrst", k=5))
    rows, labels = [], []
    for i in range(6_000):
        bad = i % 6 == 0
        mark = "###" if bad else ""
        rows.append((i, " ".join(word() + mark for _ in range(60)), "en"))
        if i % 5:
            labels.append((i, int(not bad)))
    labels = spark.createDataFrame(labels, "doc_id long, quality long")
    measured = quality.measure(documents(spark, rows))
    judged = quality.judge(measured, quality.learn_cutoffs(measured, labels)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 6_000, 6))
    assert {tuple(r["broken_rules"]) for r in judged if not r["kept"]} == {("symbols",)}


def test_quality_cutoffs_reach_languages_with_few_labels(spark):
    """Made-up words; 250 labelled good documents are enough for a cutoff, 100 are not."""
    draw = random.Random(5)
    text = lambda mark: " ".join("".join(draw.choices("aehinrst", k=5)) + mark for _ in range(60))
    rows = [(i, text("" if i % 6 else "###"), "fi") for i in range(300)]
    rows += [(i, text("" if i % 6 else "###"), "is") for i in range(300, 420)]
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i, _, _ in rows], "doc_id long, quality long")
    measured = quality.measure(documents(spark, rows))
    judged = quality.judge(measured, quality.learn_cutoffs(measured, labels)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 300, 6))


def test_one_of_each_group_stays_with_missing_and_repeated_ids(spark):
    rows = [
        (None, "nothing else is like this", "en"), (None, "told twice without id", "en"),
        (None, "told twice without id", "en"), (7, "delivered two times", "en"),
        (7, "delivered two times", "en"), (8, "one id", "en"), (8, "but another text here", "en"),
        (None, "copy of a numbered one", "en"), (9, "copy of a numbered one", "en"),
    ]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        (i, text) for i, text, _ in {*rows} - {rows[7]}
    )


def test_labels_are_joined_with_counts_not_with_texts(spark, monkeypatch):
    """With more labels than can be broadcast, a join shuffles both of its sides."""
    tables, learn, learned_from = tables_dir("sf0.001"), quality.learn_cutoffs, []
    monkeypatch.setattr(quality, "learn_cutoffs", lambda *given: learned_from.append(given[0]) or learn(*given))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = queries.read(spark, tables, "documents")
        assert corpus_pipeline.keep_good_quality(spark, docs, tables).count()
        plan = learned_from[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_pipeline_applies_every_stage(spark):
    tables = tables_dir("sf0.01")
    docs, sizes = queries.read(spark, tables, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        sizes.append(docs.count())
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = kept.cache()
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == docs.count()
    assert not docs.where(F.col("text").contains("@mail")).count()
    tokens = corpus_pipeline.run(spark, tables)
    assert tokens.count() == docs.count()
    assert tokens.where(F.size("token_ids") == 0).count() == 0


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    folder = tables_dir("sf0.001")
    docs, benchmark = (queries.read(spark, folder, t) for t in ("documents", "benchmark"))
    docs = docs.withColumn("item_ids", F.lit("x"))
    found = lambda: sorted(map(tuple, decontamination.find_contamination(docs, benchmark).collect()))
    at_once = found()
    assert any(row[docs.columns.index("n_chars") + 2] for row in at_once)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3_000)
    assert found() == at_once
    plan = decontamination.find_contamination(docs, benchmark)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("MapInArrow") == 1, "several automata in one task"
