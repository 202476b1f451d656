"""Where jobs keep the tables they maintain when no location is given.

Jobs that must remember what they already did (files loaded, events
applied, stream progress) keep their tables under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, in a subfolder named after the
job and the input it reads. Running the same job on the same input therefore
finds its earlier work.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from punchcard.operators.lineage import shared_checkpoint_folder

# Version of the on-disk layout of job tables. A change to how a job stores
# its tables bumps it, so a job never reads tables written in an older layout.
LAYOUT_VERSION = 10


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = shared_checkpoint_folder(spark)
    return f"{root}/punchcard/layout-{LAYOUT_VERSION}/{job}/{digest}"
