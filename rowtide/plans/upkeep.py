"""Jobs that keep the log, the staging tables and the serving tables in order."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, LOCATIONS, PURCHASES, EntitySpec
from rowtide.operators import capture, envelope, log_upkeep
from rowtide.operators.keyed import as_of
from rowtide.operators.dashboards import sales_cube as cube_of_sales
from rowtide.plans import duck
from rowtide.plans.common import entity_messages, load, messages, staged, topic_of, work_dir
from rowtide.plans.serving import LATEST_LOCATIONS_SQL, LATEST_PURCHASES_SQL, serving_rows
from rowtide.session import configure
from rowtide.sources.log_archive import LogArchive
from rowtide.sources.messages import message_stream
from rowtide.sources.staging_tables import load_bundles
from rowtide.sources.versions import publish_version, published_versions, read_visible, visible_version
from rowtide.streaming.replicate import await_all

TOPICS = {topic_of(e): e for e in ENTITIES.values()}


# The log ------------------------------------------------------------------------


def feed_log_compaction(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Write a log with only the messages that a full replay needs; returns their positions.

    The new log lies in ``change_messages.parquet`` in a new folder below the
    work folder, so every job can read it in place of the old one.
    """
    log = messages(spark, tables_dir)
    path = f"{work_dir(spark, 'compacted-log', work)}/change_messages.parquet"
    log_upkeep.compacted(log, TOPICS).write.parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*log_upkeep.POSITION)


def archive_log(spark: SparkSession, source: str, root: str) -> LogArchive:
    """Archive the messages landed at ``source`` since the last run on ``root``, by topic and day."""
    archive = LogArchive(spark, f"{root}/archive")
    await_all([archive.start(message_stream(spark, source), f"{root}/checkpoints/archive")])
    return archive


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the feed that are unknown, missing, or do not fit their declared column."""
    return reduce(DataFrame.unionByName, [log_upkeep.schema_drift(entity_messages(spark, tables_dir, e), e) for e in ENTITIES.values()])


# Serving tables -------------------------------------------------------------------


def purchases_with_location_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every served purchase with the buyer's location as it was at the time of purchase."""
    purchases = serving_rows(spark, tables_dir, PURCHASES).select("purchase_id", "user_id", "product", "total", "timestamp")
    moves = envelope.change_rows(entity_messages(spark, tables_dir, LOCATIONS), LOCATIONS)
    history = moves.select("user_id", "ts_ms", "offset", "city", "country", "postcode")
    found = as_of(purchases.withColumn("at", F.unix_millis("timestamp")), history, "user_id", "at", "ts_ms", "offset", "then")
    return found.select(*purchases.columns, "then.city", "then.country", "then.postcode", F.timestamp_millis("then.ts_ms").alias("located_at"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers, units and revenue by every choice of day, country and product."""
    return cube_of_sales(serving_rows(spark, tables_dir, PURCHASES), serving_rows(spark, tables_dir, LOCATIONS))


def as_served(rows: DataFrame, entity: EntitySpec) -> DataFrame:
    """Staging rows in serving types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.serving_schema().fields])


def repair_serving(spark: SparkSession, serving: dict[str, DataFrame], staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring serving tables in line with staging; returns the repairs by ``entity``, ``entity_key`` and ``action``.

    Both dictionaries hold tables by entity name, ``staging`` in serving types.
    The repaired tables are written as the next version below ``root`` and become
    visible together by one pointer, so readers see all of a repair or nothing.
    """
    before = visible_version(spark, root)
    number = 1 if before is None else before[0] + 1
    path = f"{root}/versions/{number:012d}/attempt={uuid.uuid4().hex[:12]}"
    actions = {"c": "insert", "u": "update", "d": "delete"}
    repairs = []
    for name, entity in ENTITIES.items():
        compared = f"{path}/_compared/{name}"
        capture.compare(serving[name], staging[name], entity).write.parquet(compared)
        rows = spark.read.parquet(compared)
        rows.filter(F.col("after").isNotNull()).select("after.*").write.parquet(f"{path}/{name}")
        action = F.coalesce(*[F.when(F.col("op") == op, F.lit(action)) for op, action in actions.items()])
        repairs.append(rows.filter(F.col("op").isNotNull()).select(F.lit(name).alias("entity"), F.col("message_key").alias("entity_key"), action.alias("action")))
    publish_version(spark, root, number, path)
    return reduce(DataFrame.unionByName, repairs)


def serving_repair(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Repair the four serving tables by version 2 of the staging tables.

    A run on a used work folder starts from the tables that the last one repaired.
    """
    configure(spark)
    root = work_dir(spark, "serving-repair", work)
    staging = {e.name: as_served(staged(spark, tables_dir, e, 2), e) for e in ENTITIES.values()}
    if visible_version(spark, root) is None:
        serving = {e.name: serving_rows(spark, tables_dir, e) for e in ENTITIES.values()}
    else:
        serving = {e.name: read_visible(spark, root, e.name) for e in ENTITIES.values()}
    return repair_serving(spark, serving, staging, root)


# Staging versions -----------------------------------------------------------------


def publish_with_changes(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Publish the staging tables under ``path``, with a summary of what they change.

    The summary is stored beside the tables, so that the history never lists a
    version that was written but not published.
    """
    last = visible_version(spark, root)
    summaries = []
    for name, entity in ENTITIES.items():
        new = spark.read.parquet(f"{path}/{name}")
        old = new.limit(0) if last is None else spark.read.parquet(f"{last[1]}/{name}")
        counts = {"inserted": "c", "updated": "u", "deleted": "d"}
        summaries.append(
            capture.compare(old, new, entity).agg(
                F.count("after").alias("row_count"),
                *[F.count(F.when(F.col("op") == op, 1)).alias(column) for column, op in counts.items()],
            ).select(F.lit(name).alias("table_name"), "*")
        )
    reduce(DataFrame.unionByName, summaries).coalesce(1).write.parquet(f"{path}/_changes")
    publish_version(spark, root, version, path)


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows and changed keys of every published version of every staging table below ``root``."""
    parts = [
        spark.read.parquet(f"{path}/_changes").withColumn("version", F.lit(version).cast("int")) for version, path in published_versions(spark, root)
    ]
    return reduce(DataFrame.unionByName, parts).select("table_name", "version", "row_count", "inserted", "updated", "deleted")


def staging_version_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Publish both staged versions and a load of all bundles onto them, and list what each changed."""
    configure(spark)
    root = work_dir(spark, "staging-history", work)
    for version in (1, 2, 3):
        path = f"{root}/versions/{version:012d}/attempt={uuid.uuid4().hex[:12]}"
        if version < 3:
            for e in ENTITIES.values():
                staged(spark, tables_dir, e, version).dropDuplicates([e.key]).write.parquet(f"{path}/{e.name}")
        else:
            current = {name: read_visible(spark, root, name) for name in ENTITIES}
            load_bundles(spark, load(spark, tables_dir, "bundles"), current, path)
        publish_with_changes(spark, root, version, path)
    return version_history(spark, root)


# What these jobs return, stated in DuckDB SQL over the landed tables.
LOCATION_THEN_SQL = f"""
WITH {duck.messages_cte(LOCATIONS)},
l AS (SELECT "offset", {duck.json_long("v", "'$.payload.ts_ms'")} AS ts, json_extract_string(v, '$.payload.after.user_id') AS user_id,
             {", ".join(duck.after_column(LOCATIONS, c) for c in ("city", "country", "postcode"))} FROM m)
SELECT p.purchase_id, p.user_id, p.product, p.total, p."timestamp", l.city, l.country, l.postcode, epoch_ms(l.ts) AS located_at
FROM ({LATEST_PURCHASES_SQL}) p LEFT JOIN l ON l.user_id = p.user_id AND l.ts <= epoch_ms(p."timestamp")
QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY l.ts DESC NULLS LAST, l."offset" DESC NULLS LAST) = 1
"""
ARCHIVED_DAYS_SQL = """
SELECT topic, partition, CAST("timestamp" AS DATE) AS day, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM (SELECT * FROM change_messages QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset") = 1) m GROUP BY ALL
"""
SALES_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                                 CASE WHEN grouping(product) = 0 THEN 'product' END), ''), 'all') AS level,
       day, country, product, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(quantity) AS units,
       CAST(sum(CAST(total AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM (SELECT p.*, l.country, CAST(p."timestamp" AS DATE) AS day
      FROM ({LATEST_PURCHASES_SQL}) p LEFT JOIN ({LATEST_LOCATIONS_SQL}) l ON l.user_id = p.user_id) s
GROUP BY CUBE (day, country, product)
"""


def _kept_sql(entity: EntitySpec) -> str:
    """Positions of one topic that a compacted log keeps."""
    return f"""
(WITH {duck.messages_cte(entity)},
 k AS (SELECT DISTINCT topic, partition, "offset", json_extract_string(v, '$.payload.after.{entity.key}') AS image,
              CASE WHEN json_extract_string(v, '$.payload.op') = 'd' THEN json_extract_string(v, '$.payload.before.{entity.key}') END AS gone FROM m),
 r AS (SELECT *, row_number() OVER (PARTITION BY coalesce(image, gone), image IS NULL ORDER BY "offset" DESC) AS n,
              max(CASE WHEN image IS NOT NULL THEN "offset" END) OVER (PARTITION BY coalesce(image, gone)) AS last_image
       FROM k WHERE coalesce(image, gone) IS NOT NULL)
 SELECT topic, partition, "offset" FROM r WHERE n = 1 AND (image IS NOT NULL OR last_image IS NULL OR "offset" > last_image))"""


COMPACTED_POSITIONS_SQL = " UNION ALL ".join(
    [*map(_kept_sql, ENTITIES.values()), f"(SELECT DISTINCT topic, partition, \"offset\" FROM change_messages WHERE NOT starts_with(topic, '{duck.TOPIC_PREFIX}'))"]
)


def _drift_sql(entity: EntitySpec) -> str:
    columns = "[" + ", ".join(f"'{c}'" for c in entity.columns) + "]"
    misfits = [
        f"CASE WHEN json_extract_string(a, '$.{c}') IS NOT NULL AND x.\"{c}\" IS NULL THEN '{c}' END" for c in entity.columns
    ]
    typed = ", ".join(duck.after_column(entity, c) for c in entity.columns)
    return f"""
(WITH {duck.messages_cte(entity)},
 i AS (SELECT DISTINCT topic, partition, "offset", log_time, v FROM m WHERE json_type(v, '$.payload.after') = 'OBJECT'),
 d AS (SELECT i.*, v->'$.payload.after' AS a, x FROM (SELECT *, (SELECT t FROM (SELECT {typed}) t) AS x FROM i) i),
 f AS (SELECT topic, log_time, unnest(list_filter(json_keys(a), lambda k: NOT list_contains({columns}, k))) AS field, 'unknown' AS drift FROM d
       UNION ALL SELECT topic, log_time, unnest(list_filter({columns}, lambda k: NOT list_contains(json_keys(a), k))), 'missing' FROM d
       UNION ALL SELECT topic, log_time, unnest(list_filter([{", ".join(misfits)}], lambda k: k IS NOT NULL)), 'misfit' FROM d)
 SELECT topic, field, drift, count(*) AS messages, min(log_time) AS first_seen, max(log_time) AS last_seen FROM f GROUP BY ALL)"""


SCHEMA_DRIFT_SQL = " UNION ALL ".join(map(_drift_sql, ENTITIES.values()))


def _differs_sql(entity: EntitySpec) -> str:
    return " OR ".join(f'o."{c}" IS DISTINCT FROM n."{c}"' for c in entity.columns if c != entity.key)


def _repairs_sql(entity: EntitySpec) -> str:
    k = entity.key
    types = {"money": "DOUBLE", "number": "VARCHAR"}
    columns = ", ".join(f'CAST("{f.name}" AS {types[f.kind]}) AS "{f.name}"' if f.kind in types else f'"{f.name}"' for f in entity.fields)
    return f"""
(SELECT '{entity.name}' AS entity, coalesce(o.{k}, n.{k}) AS entity_key,
        CASE WHEN o.{k} IS NULL THEN 'insert' WHEN n.{k} IS NULL THEN 'delete' ELSE 'update' END AS action
 FROM ({duck.latest(entity)}) o FULL OUTER JOIN (SELECT DISTINCT {columns} FROM staged_{entity.name} WHERE version = 2) n ON o.{k} = n.{k}
 WHERE o.{k} IS NULL OR n.{k} IS NULL OR {_differs_sql(entity)})"""


SERVING_REPAIRS_SQL = " UNION ALL ".join(map(_repairs_sql, ENTITIES.values()))


def _history_sql(entity: EntitySpec, version: int) -> str:
    k = entity.key
    tables = [f"SELECT DISTINCT * EXCLUDE (version) FROM staged_{entity.name} WHERE version = {v}" for v in range(3)]
    tables.append(duck.upserted(entity, duck.accepted(entity)))
    return f"""
(SELECT '{entity.name}' AS table_name, {version} AS version, count(n.{k}) AS row_count, count(*) FILTER (WHERE o.{k} IS NULL) AS inserted,
        count(*) FILTER (WHERE o.{k} = n.{k} AND ({_differs_sql(entity)})) AS updated, count(*) FILTER (WHERE n.{k} IS NULL) AS deleted
 FROM ({tables[version - 1]}) o FULL OUTER JOIN ({tables[version]}) n ON o.{k} = n.{k})"""


VERSION_HISTORY_SQL = " UNION ALL ".join(_history_sql(e, v) for e in ENTITIES.values() for v in (1, 2, 3))
