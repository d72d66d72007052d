"""Session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Times in the data are naive UTC; every parse and format assumes a UTC session.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    # A field that does not fit its declared type becomes NULL instead of
    # erasing the whole parsed record.
    "spark.sql.json.enablePartialResults": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; leaves all other settings alone."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep checkpoints, serving tables and intermediate tables below it, so
    that every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/rowtide/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table named ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
