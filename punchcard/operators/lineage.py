"""Cutting lineage for iterative jobs.

Iterative algorithms reuse a DataFrame across rounds. Reliable checkpoints
write it to the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so a lost executor does not force a recomputation from the first round, and
the plan of the next round starts from the written data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or a folder already set on the
    context). A session on a local master without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a folder on
    one machine is not shared.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    folder = configured or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="punchcard-checkpoints-")
        context.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so jobs can checkpoint"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_checkpoint_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def write_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from those files.

    Unlike a checkpoint, later queries read only the columns and row groups they need.
    """
    spark = df.sparkSession
    folder = f"{shared_checkpoint_folder(spark)}/written-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
