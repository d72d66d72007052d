"""Publishing a complete version of several tables to readers at once.

A writer finishes every table of a version in its own folder, then appends
one small pointer row naming the version.  Readers resolve the newest
pointer and read all tables from that one folder, so they see either every
table of a version or none of it; a load that fails before publishing is
invisible.  A one-file append is committed by a single rename, which is
atomic on HDFS-like stores; on object stores use a catalog table swap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

POINTER_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType(), False), T.StructField("path", T.StringType(), False)]
)


def publish_version(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Make the tables under ``path`` the visible version ``version``.

    A retry adds a pointer and removes none, so readers never miss a version.
    Attempts at one version hold equal tables, so either may be read.
    """
    pointer = spark.createDataFrame([(version, path)], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").parquet(f"{root}/_published/version={version:012d}")


def published_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Every published ``(version, path)``, oldest first; one path of a version published twice."""
    pointers = spark.read.schema(POINTER_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/_published")
    return [tuple(r) for r in pointers.groupBy("version").agg(F.min("path")).orderBy("version").collect()]


def visible_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest published ``(version, path)``, or None before the first publish."""
    try:
        pointers = spark.read.schema(POINTER_SCHEMA).option("recursiveFileLookup", "true").parquet(
            f"{root}/_published"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = pointers.orderBy(F.desc("version"), "path").select("version", "path").first()
    return None if row is None else (row["version"], row["path"])


def read_visible(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the visible version."""
    found = visible_version(spark, root)
    if found is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{found[1]}/{table}")
