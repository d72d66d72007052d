"""Loading landed tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, EntitySpec
from rowtide.session import configure, new_work_dir, table_path
from rowtide.sources.messages import read_messages, topic_filter

PREFIX = "src01"
DATABASE = "profile_store"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def messages_path(tables_dir: str) -> str:
    return table_path(tables_dir, "change_messages")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, messages_path(tables_dir))


def topic_of(entity: EntitySpec) -> str:
    return entity.topic(PREFIX, DATABASE)


def entity_messages(spark: SparkSession, tables_dir: str, entity: EntitySpec) -> DataFrame:
    return topic_filter(messages(spark, tables_dir), topic_of(entity))


def staged(spark: SparkSession, tables_dir: str, entity: EntitySpec, version: int) -> DataFrame:
    """One version of a staged table, without the version column."""
    table = load(spark, tables_dir, f"staged_{entity.name}")
    return table.filter(F.col("version") == version).select(*entity.columns)


def work_dir(spark: SparkSession, job: str, work: str | None = None) -> str:
    return work.rstrip("/") if work else new_work_dir(spark, job)


__all__ = ["ENTITIES", "load", "messages", "entity_messages", "staged", "topic_of", "work_dir"]
