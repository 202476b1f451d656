"""Tables that change by whole versions, so readers never see a partial write.

A table lives in one root folder. Every write puts its Parquet data into a
fresh folder named after the version and a random suffix, then publishes the
version with a small commit marker under ``_commits/``. A marker is a
one-row JSON dataset that Spark's output committer makes visible only once
it is complete, and it lists the data folders that make up the version
(several for appends). Readers take the newest marker, so they see either the
previous version or the new one, never a mix. A write that stops before its
marker leaves an unreferenced folder that no reader ever opens; retrying
writes a new folder.

Each marker also carries a small JSON ``state`` for the job that wrote it,
such as the input files already loaded, the last arrival time processed or
the last stream batch applied. The table and the bookkeeping that makes a
rerun safe therefore change together in one step.

A table has a single writer at a time; concurrent writers are not arbitrated.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("schema", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)


# Appended batches that a table gathers before they are written together as one part.
# Tables that resolve their rows when read compact themselves sooner (``COMPACT_EVERY``).
BATCHES_PER_PART = 64


@dataclass(frozen=True)
class Version:
    """One committed version of a table."""

    version: int
    parts: list[str]
    schema: T.StructType
    state: dict = field(default_factory=dict)


class VersionedTable:
    """A Parquet table under ``root`` that is replaced or appended to atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current(self) -> Version | None:
        """The newest committed version, or None for a table never written.

        Marker folder names start with the zero-padded version, so listing the
        names (a metadata call) finds the newest; only that marker is read. A
        marker whose write never completed has no data file and is skipped.
        """
        names = self._marker_names()
        if names is None:
            return self._newest_of(f"{self._commits}/*")
        for name in sorted(names, reverse=True):
            head = self._newest_of(f"{self._commits}/{name}")
            if head is not None:
                return head
        return None

    def _marker_names(self) -> list[str] | None:
        """Names under ``_commits`` via the Hadoop file system, or None if it is not reachable."""
        context = self.spark.sparkContext
        jvm = getattr(context, "_jvm", None)
        if jvm is None:
            return None
        path = jvm.org.apache.hadoop.fs.Path(self._commits)
        fs = path.getFileSystem(context._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in fs.listStatus(path)
            if status.isDirectory() and not status.getPath().getName().startswith(("_", "."))
        ]

    def _newest_of(self, location: str) -> Version | None:
        try:
            markers = self.spark.read.schema(_MARKER_SCHEMA).json(location)
            newest = markers.orderBy(markers.version.desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not newest:
            return None
        row = newest[0]
        return Version(
            version=row.version,
            parts=list(row.parts),
            schema=T.StructType.fromJson(json.loads(row.schema)),
            state=json.loads(row.state) if row.state else {},
        )

    def read(self) -> DataFrame | None:
        """The rows of the newest version, or None for a table never written."""
        head = self.current()
        if head is None:
            return None
        return self._read_version(head)

    def read_or_empty(self, schema: T.StructType) -> DataFrame:
        """The newest rows, or an empty DataFrame of ``schema`` before the first write."""
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def _read_version(self, version: Version) -> DataFrame:
        if not version.parts:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*version.parts)

    def _write_part(self, df: DataFrame, version: int, kind: str = "rows") -> str:
        part = f"{self.root}/{kind}-{version:08d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(part)
        return part

    def _commit(self, version: int, parts: list[str], schema: T.StructType, state: dict) -> Version:
        marker = self.spark.createDataFrame(
            [(version, parts, schema.json(), json.dumps(state, sort_keys=True))], _MARKER_SCHEMA
        )
        marker_dir = f"{self._commits}/{version:08d}-{uuid.uuid4().hex}"
        marker.coalesce(1).write.mode("errorifexists").json(marker_dir)
        return Version(version, parts, schema, state)

    def replace(self, df: DataFrame, state: dict | None = None) -> Version:
        """Publish ``df`` as the whole new content of the table."""
        head = self.current()
        version = 0 if head is None else head.version + 1
        part = self._write_part(df, version)
        return self._commit(version, [part], df.schema, state or {})

    def replace_with_folders(self, folders: list[str], schema: T.StructType) -> Version:
        """Publish Parquet folders that a job has already written as the whole new content."""
        head = self.current()
        return self._commit(0 if head is None else head.version + 1, folders, schema, {})

    def append(self, df: DataFrame | None, state: dict | None = None) -> Version:
        """Publish the current rows plus ``df``; ``df=None`` only updates the state."""
        head = self.current()
        version = 0 if head is None else head.version + 1
        parts = [] if head is None else list(head.parts)
        schema = df.schema if df is not None else (head.schema if head else T.StructType())
        if df is not None:
            parts.append(self._write_part(df, version, "batch"))
            batches = [p for p in parts if p.rsplit("/", 1)[-1].startswith("batch-")]
            if len(batches) >= BATCHES_PER_PART:
                together = self.spark.read.schema(schema).parquet(*batches)
                parts = [p for p in parts if p not in batches] + [self._write_part(together, version)]
        merged = {} if head is None else dict(head.state)
        merged.update(state or {})
        return self._commit(version, parts, schema, merged)


# --- merge-on-read tables ----------------------------------------------------------
#
# A table that changes a few keys at a time appends only the changed rows,
# tagged with the id of the write (a stream batch or a job run); readers resolve
# the rows per key. Every so often a write compacts the table to its resolved
# rows, so reads stay short.

BATCH_COLUMN = "_batch"

# Parts a merge-on-read table may gather before the next write compacts it.
COMPACT_EVERY = 32


def latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolve appended updates: the row of the newest batch for each key (NULL keys included)."""

    def resolve(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        return rows.groupBy(*keys).agg(newest).select(*keys, *[f"_row.{v}" for v in values])

    return resolve


def summed_per_key(keys: list[str], casts: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    """Resolve appended increments: their sum per key (NULL when every increment is NULL)."""

    def resolve(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *[F.sum(c).cast(t).alias(c) for c, t in casts.items()]
        )

    return resolve


def merge_on_read(
    table: VersionedTable,
    rows: DataFrame,
    batch_id: int,
    resolve: Callable[[DataFrame], DataFrame],
    state: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Append one batch's rows, compacting the table once it holds ``compact_every`` parts.

    Appending costs what the batch changed, not the size of the table;
    compaction rewrites the resolved rows once in a while so reads stay short.
    """
    tagged = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    head = table.current()
    new_state = {"batch_id": batch_id, **(state or {})}
    if head is None or len(head.parts) < compact_every:
        table.append(tagged, new_state)
        return
    everything = table.read().unionByName(tagged)
    compacted = resolve(everything).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    merged = dict(head.state)
    merged.update(new_state)
    table.replace(compacted, merged)


def read_resolved(
    table: VersionedTable, resolve: Callable[[DataFrame], DataFrame], schema
) -> DataFrame:
    """The resolved rows of a merge-on-read table, or an empty frame of ``schema``."""
    rows = table.read()
    if rows is None:
        return table.spark.createDataFrame([], schema)
    return resolve(rows)
