"""Namespaces and tables in Spark's catalog for the staging and serving layers.

Creation is idempotent: a namespace or table that exists is left as it is,
data included, so running it again changes nothing.  Tables are Parquet
tables at locations below a caller-given root, which keeps them on the
cluster's shared storage whatever the warehouse setting is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, EntitySpec

LAYERS = ("staging", "serving")


def layer_schema(entity: EntitySpec, layer: str) -> T.StructType:
    """Declared schema of ``entity`` in ``layer``; only the key is not nullable."""
    if layer == "staging":
        return entity.staging_schema(key_nullable=False)
    return entity.serving_schema(key_nullable=False)


def column_ddl(schema: T.StructType) -> str:
    """The columns of a CREATE TABLE statement."""
    cols = []
    for f in schema.fields:
        null = "" if f.nullable else " NOT NULL"
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{null}")
    return ", ".join(cols)


def ensure_tables(
    spark: SparkSession, root: str, namespaces: dict[str, str] | None = None, entities=None
) -> dict[str, list[str]]:
    """Create the layer namespaces and their tables where missing.

    ``namespaces`` maps layer to namespace name (default: the layer name).
    Returns the qualified table names by layer.
    """
    namespaces = namespaces or {layer: layer for layer in LAYERS}
    entities = list(entities or ENTITIES.values())
    created: dict[str, list[str]] = {}
    for layer, ns in namespaces.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{root}/{ns}.db'")
        created[layer] = []
        for e in entities:
            name = f"`{ns}`.`{e.name}`"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(layer_schema(e, layer))}) "
                f"USING parquet LOCATION '{root}/{ns}.db/{e.name}'"
            )
            created[layer].append(f"{ns}.{e.name}")
    return created


def column_listing(spark: SparkSession, namespaces: dict[str, str] | None = None, entities=None) -> DataFrame:
    """One row per column of every layer table, as the catalog reports it.

    ``position`` counts from 1 in table order.  Nullability is the declared
    one: Parquet tables read every column as nullable, so the catalog cannot
    be trusted for it.
    """
    namespaces = namespaces or {layer: layer for layer in LAYERS}
    entities = list(entities or ENTITIES.values())
    rows = []
    for layer, ns in namespaces.items():
        for e in entities:
            declared = {f.name: f.nullable for f in layer_schema(e, layer).fields}
            for pos, c in enumerate(spark.catalog.listColumns(f"{ns}.{e.name}"), start=1):
                rows.append((layer, e.name, c.name, pos, c.dataType, declared.get(c.name, c.nullable)))
    schema = "layer string, table_name string, column_name string, position int, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def register_serving_views(
    spark: SparkSession, namespace: str, tables: dict, repoint: bool = False
) -> list[str]:
    """Expose keyed serving tables in the catalog as ``<namespace>.<table>`` views.

    The namespace is created if missing; each view holds the keyed table's
    reading rule (the kept row per key over all batch folders), so a reader
    querying the name sees the table's content.  An existing view is left as
    it is unless ``repoint`` is set, for example after compaction; an existing
    table of that name is always left.  Returns the views made or repointed.  ``tables`` maps names to
    :class:`~rowtide.sources.keyed_table.KeyedTable` objects.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(namespace)}
    names = []
    for name, table in tables.items():
        if name in kinds and not (repoint and kinds[name] == "VIEW"):
            continue
        cols = [f.name for f in table.schema.fields]
        others = [c for c in cols if c != table.key]
        pick = "min_by" if table.keep == "first" else "max_by"
        row = ", ".join(f"`{c}`" for c in others)
        deleted = "WHERE NOT _row._deleted" if table.apply_deletes else ""
        spark.sql(
            f"""CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS
            SELECT `{table.key}`, {", ".join(f"_row.`{c}` AS `{c}`" for c in others)}
            FROM (
              SELECT `{table.key}`, {pick}(struct({row}, _deleted), struct(_offset, _partition)) AS _row
              FROM parquet.`{table.path}/batches`
              WHERE `{table.key}` IS NOT NULL OR _deleted
              GROUP BY `{table.key}`
            ) {deleted}"""
        )
        names.append(f"{namespace}.{name}")
    return names
