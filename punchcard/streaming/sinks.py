"""Exactly-once sinks for streaming jobs.

Appends use Spark's file sink, whose metadata log records every committed
micro-batch so a restarted query neither repeats nor skips one. Results that
change over time (running totals, merged dimension rows) are kept in a
:class:`~punchcard.sources.versioned.VersionedTable` from ``foreachBatch``:
each commit records the micro-batch id it applied, and a batch that is
replayed after a failure finds its id already recorded and is skipped.

Running results are merge-on-read: a micro-batch appends only the rows it
changed (new totals, or increments), tagged with its batch id, and readers
resolve them per key; every so often a write compacts the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punchcard.sources.versioned import (
    Version,
    VersionedTable,
    latest_per_key,
    merge_on_read,
    read_resolved,
    summed_per_key,
)

__all__ = [
    "append_files",
    "applied_batch",
    "latest_per_key",
    "merge_batches",
    "merge_on_read",
    "read_resolved",
    "run",
    "summed_per_key",
]


def append_files(stream: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append a stream's rows to Parquet files under ``target``, exactly once."""
    return (
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def applied_batch(version: Version | None, key: str = "batch_id") -> int:
    """The last micro-batch id recorded in a table's commit, -1 before the first."""
    if version is None:
        return -1
    return int(version.state.get(key, -1))


def merge_batches(
    stream: DataFrame,
    spark: SparkSession,
    table_root: str,
    checkpoint: str,
    name: str,
    merge: Callable[[DataFrame, VersionedTable, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``merge(batch, table, batch_id)`` for each micro-batch not yet applied.

    ``merge`` must commit the table with ``{"batch_id": batch_id}`` in its
    state; the guard here skips a batch whose id is already committed.
    """
    table = VersionedTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= applied_batch(table.current()):
            return
        # A merge may read the micro-batch more than once (outputs, clock);
        # keep it for the duration instead of re-reading its files.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge(batch, table, batch_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .foreachBatch(apply)
        .start()
    )


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, raising its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
