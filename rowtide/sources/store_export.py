"""Exporting serving tables into an external keyed store by whole-row upsert.

With a store connector on the classpath (for example
``org.apache.spark.sql.cassandra`` with ``keyspace`` and ``table`` options),
rows are appended through it and the store's primary key turns the append
into a whole-row upsert.  Without one, the export goes to a keyed Parquet
table below ``target``, where each export is a batch and the newest export
of a key wins whole, NULLs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.entities import EntitySpec
from rowtide.sources.keyed_table import KeyedTable


def export_keyed(
    rows: DataFrame,
    entity: EntitySpec,
    target: str,
    export_id: int | None = None,
    store_format: str | None = None,
    options: dict | None = None,
) -> KeyedTable | None:
    """Upsert ``rows`` (one per key) into the store; ``export_id`` must rise per export.

    Without an ``export_id`` the next one after the highest in the store is taken.
    """
    if store_format:
        rows.write.format(store_format).options(**(options or {})).mode("append").save()
        return None
    table = KeyedTable(rows.sparkSession, target, entity.key, entity.serving_schema())
    if export_id is None:
        export_id = table.last_position() + 1
    stamped = rows.select(
        *entity.columns, F.lit(export_id).cast("bigint").alias("offset"), F.lit(0).alias("partition")
    )
    table.write_batch(stamped, "export", export_id)
    return table


def export_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write ``rows`` to a JDBC table (for example to hand staging tables to a database).

    Spark's JDBC writer inserts; a keyed upsert needs the database's own
    MERGE or ON CONFLICT on a staging copy.  Partition ``rows`` to the
    number of connections the database should see.
    """
    rows.write.jdbc(url, table, mode=mode, properties=properties or {})
