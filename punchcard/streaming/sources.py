"""Streaming sources: purchase files picked up as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.sources.tables import MEMBER_UPDATES_SCHEMA, PURCHASES_SCHEMA


def either_shape(table: str) -> str:
    """A path pattern for a table that may be one Parquet file or a folder of parts.

    Spark streams a plain path only if it is a folder, but a pattern whatever it matches.
    """
    return f"{table[:-1]}[{table[-1]}]"


def _file_stream(spark, schema, folder, file_glob, max_files_per_trigger) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def purchase_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Purchase rows from Parquet files landing in ``folder``, oldest file first.

    The schema is declared, never inferred, so a malformed file fails the
    micro-batch instead of changing the stream's types.
    """
    return _file_stream(spark, PURCHASES_SCHEMA, folder, file_glob, max_files_per_trigger)


def member_update_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Member change events from Parquet files landing in ``folder``."""
    return _file_stream(spark, MEMBER_UPDATES_SCHEMA, folder, file_glob, max_files_per_trigger)
