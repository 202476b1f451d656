"""From raw documents to training tokens, in five stages.

Low quality goes first, then near copies, documents that hold benchmark passages
and personal data; what is left is encoded. Each stage reads what its predecessor
wrote, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import bpe, decontamination, pii, quality, queries, simhash
from punchcard.operators.lineage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Each text is measured once, where it is. What passes the base rules is written before
    the cutoffs are learned, so only counts are joined with the labels and no text is shuffled.
    """
    measured = materialize(quality.measure(docs).where(~quality.base_failed()))
    cutoffs = quality.learn_cutoffs(measured, queries.read(spark, sf_dir, "labels"))
    return quality.judge(measured, cutoffs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, and all that have no copy.

    The one with the least ``doc_id`` stays. Rows are told apart by numbers of their
    own, as ids may be missing or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows, doc_id="_row", words_each=3, radius=2)
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (
        groups.join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(F.min(by_id)["_row"].alias("_row"))
    )
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their lengths counted again."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    kept = [c for c in docs.columns if c != "text"]
    return bpe.encode_texts(docs, queries.tokenizer_file(queries.BPE_FILE), keep=kept)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    folder = queries.written_run_folder(spark)
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
