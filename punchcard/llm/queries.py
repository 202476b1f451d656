"""Each training-data operator applied to its whole table, reported per row.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``benchmark``, ``labels`` and ``conversations`` as Parquet. The reports
carry ids, counts and digests, so two runs can be compared without moving texts.
Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import (
    bpe,
    chat,
    decontamination,
    html_extraction,
    merkle,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    warc,
)
from punchcard.operators.lineage import materialize, shared_checkpoint_folder

BPE_FILE = "byte_bpe_50k.json"
UNIGRAM_FILE = "piece_bpe_32k.model"
SHUFFLE_SEED = 20_240


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary: ``doc_id``, ``n_tokens``."""
    documents = read(spark, tables, "documents")
    return token_counts.count_tokens(documents, tokenizer_file(UNIGRAM_FILE), keep=["doc_id"])


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    pages = read(spark, tables, "pages")
    return html_extraction.extract_main_text(pages, keep=["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data found in every document: counts per kind and all spans."""
    return pii.span_report(read(spark, tables, "documents"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    tokenizer = tokenizer_file(BPE_FILE)
    encoded = bpe.encode_texts(read(spark, tables, "documents"), tokenizer, keep=["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_tokens(
        encoded.select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(ids, 256).alias("ids_sha256"),
            "token_ids",
        ),
        tokenizer,
        keep=["doc_id", "n_tokens", "ids_sha256"],
    ).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded_text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, tables, "documents"), words_each=3, radius=2)
    written = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", written.alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by at most one."""
    shuffled = sharding.shuffle_into_shards(
        read(spark, tables, "documents").select("doc_id", "text"), 16, SHUFFLE_SEED
    )
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and which items those are."""
    found = decontamination.find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it reads back from the archive: payload size, digest, kind and reference."""
    bundles = materialize(warc.write_bundles(read(spark, tables, "pages")))
    return warc.read_bundles(bundles).drop("payload")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the result."""
    tokenizer = tokenizer_file(BPE_FILE)
    return chat.read_back(chat.format_conversations(conversations, tokenizer), tokenizer)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules for every document and whether it is kept."""
    measured = materialize(
        quality.measure(read(spark, tables, "documents"), keep=["doc_id", "lang"])
    )
    cutoffs = quality.learn_cutoffs(measured, read(spark, tables, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document: counts per known form and all spans."""
    found = secret_scan.find_secrets(read(spark, tables, "documents"), keep=["doc_id"])
    forms = secret_scan.KINDS[:-1]
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    known = F.filter("secrets", lambda s: s["kind"] < len(forms))
    return found.select(
        "doc_id",
        *(F.size(of_kind(i)).cast("long").alias(f"n_{name}") for i, name in enumerate(forms)),
        F.sha2(secret_scan.written(known), 256).alias("base_sha256"),
        secret_scan.written(F.col("secrets")).alias("spans"),
    )


def manifest_report(proven: DataFrame) -> DataFrame:
    """Proofs in short, and whether each row's ``presented`` leaf leads to the root."""
    folded = merkle.fold(F.col("presented"), F.col("proof"))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def written_run_folder(spark: SparkSession) -> str:
    """A new folder for one run's tables, in the cluster's shared checkpoint folder."""
    run = spark.sql("SELECT uuid()").first()[0]
    return f"{shared_checkpoint_folder(spark)}/corpus-{run}"
