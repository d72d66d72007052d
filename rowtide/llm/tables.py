"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rowtide.session import configure, new_work_dir, table_path

# Whole texts travel to Python in Arrow batches; both bounds keep a worker's
# memory level when some texts are very long.
_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


_shipped: set[str] = set()


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` in ``tables_dir``."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def prepare(spark: SparkSession) -> None:
    """Session settings and this package on the executors, for operators that run Python there."""
    configure(spark)
    small_batches(spark)
    ship_package(spark.sparkContext)


def ship_package(context: SparkContext) -> None:
    """Send this package's modules to the executors, once per application."""
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def small_batches(spark: SparkSession) -> None:
    """Bound the rows and bytes handed to a Python worker at once."""
    for key, value in _BATCHES.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it ran, and work done in Python is not repeated by a second reader.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
