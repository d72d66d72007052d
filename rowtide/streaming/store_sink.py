"""Replicating change topics into an external keyed store.

Such a store keeps one row per key and no log positions: the write that comes
last stays.  So the order is settled before anything is written.  A streaming
aggregation holds each key's latest row in its state, and every batch writes the
latest rows of the keys that it touched.  A change that arrives late writes the
newer row once more, and so does a batch that is repeated after a failure.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.entities import EntitySpec
from rowtide.sources.catalog import column_ddl, layer_schema
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.store_export import export_keyed
from rowtide.streaming.dedup import use_rocksdb_state
from rowtide.streaming.replicate import start_writer


class Store(Protocol):
    """A keyed store: whole rows replace those with the same key, NULLs included."""

    def create_table(self, entity: EntitySpec) -> None:
        """Create the entity's table if it is missing."""

    def upsert(self, rows: DataFrame, entity: EntitySpec) -> None:
        """Write rows with distinct keys."""

    def read(self, entity: EntitySpec) -> DataFrame:
        """The table's rows."""


class FileStore:
    """A keyed store in files below ``root``, for places without a store server.

    Writes to one table must not overlap, which holds for the batches of a stream.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _table(self, entity: EntitySpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{entity.name}", entity.key, entity.serving_schema())

    def create_table(self, entity: EntitySpec) -> None:
        """Nothing to do: a table without writes reads as an empty one."""

    def upsert(self, rows: DataFrame, entity: EntitySpec) -> None:
        export_keyed(rows, entity, f"{self.root}/{entity.name}")

    def read(self, entity: EntitySpec) -> DataFrame:
        return self._table(entity).read()


class CatalogStore:
    """A keyed store behind a Spark catalog whose tables have primary keys, such as Cassandra's.

    ``namespace`` is the catalog and keyspace, for example ``cassandra.shop``.  The
    catalog must be configured in the session.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark, self.namespace = spark, namespace

    def create_table(self, entity: EntitySpec) -> None:
        columns = column_ddl(layer_schema(entity, "serving"))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.namespace}.{entity.name} ({columns}) PARTITIONED BY ({entity.key})")

    def upsert(self, rows: DataFrame, entity: EntitySpec) -> None:
        rows.writeTo(f"{self.namespace}.{entity.name}").append()

    def read(self, entity: EntitySpec) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{entity.name}")


def latest_rows(events: DataFrame, entity: EntitySpec) -> DataFrame:
    """Per key, the row of the highest log position so far; on a stream, of the keys a batch touches."""
    others = [c for c in entity.columns if c != entity.key]
    latest = F.max_by(F.struct(*others), F.struct("offset", "partition")).alias("row")
    return events.groupBy(entity.key).agg(latest).select(*[entity.key if c == entity.key else F.col(f"row.{c}") for c in entity.columns])


def start_store_replication(
    events: DataFrame, entity: EntitySpec, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep the store's table of ``entity`` up to date with a stream of decoded ``events``.

    Without ``every`` the query ends with its input; with it, such as
    ``"10 seconds"``, it runs at that interval until it is stopped.  A restart on
    the same ``checkpoint`` continues after the last finished batch.
    """
    use_rocksdb_state(events.sparkSession)
    store.create_table(entity)
    writer = latest_rows(events, entity).writeStream.outputMode("update")
    return start_writer(writer.foreachBatch(lambda batch, _: store.upsert(batch, entity)), checkpoint, every)
