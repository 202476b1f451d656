"""A uniform shuffle of a table into shards of exact size.

Sending each row to a random shard gives shards of unequal size. Here the sizes
are fixed first, and a communication matrix says how many rows each partition
sends to each shard. Drawing that matrix from the multivariate hypergeometric
law makes the result a uniformly random arrangement:

1. count the rows of each input partition;
2. draw the matrix, the same for everyone who knows the seed: partitions are
   halved again and again, and each half draws its share of every shard;
3. each partition permutes its own rows among the shards it must serve and gives
   each row a random key;
4. rows are exchanged, and each shard permutes what it received by sorting it by
   key. Ranges of keys form cells that sort on their own, so no task holds a whole
   shard; counting the cells first tells where each one starts.

The driver sees one count per partition. A task that runs again draws the same
numbers, so lost executors change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

# NumPy's generator draws from populations up to this size.
LARGEST_POPULATION = 10**9


def near_equal(total: int, parts: int) -> list[int]:
    """Sizes of ``parts`` parts of ``total``, at most one apart."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from a population are good."""
    if max(good, bad) < LARGEST_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    mean = drawn * good / total
    spread = (mean * (bad / total) * (total - drawn) / (total - 1)) ** 0.5
    k = np.arange(max(low, int(mean - 12 * spread)), min(high, int(mean + 12 * spread) + 1) + 1)
    steps = np.log((good - k[:-1]) / (k[:-1] + 1)) + np.log(
        (drawn - k[:-1]) / (bad - drawn + k[:-1] + 1)
    )
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(weights - weights.max())
    return int(rng.choice(k, p=weights / weights.sum()))


def matrix_row(
    counts: Sequence[int], targets: Sequence[int], row: int, seed: int
) -> list[int]:
    """How many rows partition ``row`` sends to each target.

    Walks down the halving of the partitions to ``row``; every draw depends on
    the seed and the range alone, so all rows of the matrix fit together.
    """
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    low, high, open_places = 0, len(counts), list(targets)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left, wanted = [], int(before[middle] - before[low])
        rest = int(before[high] - before[low])
        for places in open_places:
            rest -= places
            left.append(hypergeometric(rng, places, rest, wanted))
            wanted -= left[-1]
        if row < middle:
            high, open_places = middle, left
        else:
            low, open_places = middle, [a - b for a, b in zip(open_places, left, strict=True)]
    return open_places


def deal(df: DataFrame, counts: list[int], shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and a random ``_key`` to every row, as the matrix demands."""
    plan = df.sparkSession.sparkContext.broadcast(counts)
    schema = StructType(
        df.schema.fields + [StructField("shard", IntegerType()), StructField("_key", LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, me, at = plan.value, TaskContext.get().partitionId(), 0
        expected = counts[me] if me < len(counts) else 0
        rng = np.random.default_rng([seed, len(counts), me])
        shard = np.empty(0, dtype=np.int32)
        if expected:
            row = matrix_row(counts, near_equal(sum(counts), shards), me, seed)
            shard = np.repeat(np.arange(shards, dtype=np.int32), row)
            rng.shuffle(shard)
        key = rng.integers(0, 2**63 - 1, expected)
        for batch in batches:
            upto = at + batch.num_rows
            if upto > expected:
                break
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard[at:upto]), pa.array(key[at:upto])],
                names=[*batch.schema.names, "shard", "_key"],
            )
            at = upto
        if at != expected:
            raise RuntimeError(f"partition {me} has other rows than were counted")

    return df.mapInArrow(run, schema)


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, rows_per_cell: int = 20_000
) -> DataFrame:
    """All rows and columns of ``df`` plus ``shard`` and ``slot``, a row's place in its shard.

    Shard sizes differ by at most one row and slots run from 0 without gaps;
    every arrangement is equally likely. Values play no part, so nulls and
    repeated rows are shuffled like any others, and an empty table stays empty.
    The rows are written to the shared checkpoint folder first, so that both passes
    find the same partitions whatever happens to the executors in between. Columns
    already named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in {"shard", "slot"}]
    df = materialize(df.select(*(df[c] for c in kept)))
    counted = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    counts = [0] * (max([r["p"] for r in counted], default=0) + 1)
    for r in counted:
        counts[r["p"]] = r["count"]
    cell_bits = (sum(counts) // (shards * rows_per_cell)).bit_length()
    cell = F.shiftrightunsigned("_key", 63 - cell_bits).alias("_cell")
    rowless = df.select(F.lit(True).alias("_row"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        deal(rowless, counts, shards, seed)
        .groupBy("shard", cell)
        .count()
        .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    order = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key"))
    return (
        deal(df, counts, shards, seed)
        .select("*", cell)
        .withColumn("_order", order)
        .join(broadcast_if_bounded(starts), ["shard", "_cell"])
        .select(*kept, "shard", (F.col("_start") + F.col("_order") - 1).alias("slot"))
    )
