"""Capture jobs: change events and messages from versions of the staging tables.

A first load is captured as a snapshot (every row an ``op = 'r'`` event), and
each later version as the diff against the previous one.  Published
messages use the wire encodings of the feed, so decoding them with the
serving jobs gives back the staged values.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, PURCHASES, USERS, EntitySpec
from rowtide.operators import capture
from rowtide.plans.common import DATABASE, PREFIX, load, staged, work_dir
from rowtide.plans.serving import replicate_to
from rowtide.session import configure


def _millis(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp() * 1000)


# Capture times of the two staged versions (as of these UTC dates).
VERSION_TIMES_MS = {1: _millis("2026-03-16"), 2: _millis("2026-03-30")}
MESSAGE_COLUMNS = ["topic", "message_key", "op", "value"]


def _version_diff(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    """Change events from version 1 to version 2 of a staged table, in one scan."""
    return capture.diff_versions(load(spark, tables_dir, f"staged_{entity.name}"), entity, 1, 2)


def _diff(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    return _version_diff(spark, tables_dir, entity).select(F.col("message_key").alias(entity.key), "op", "changed")


def cdc_diff_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, update and delete events from users version 1 to version 2."""
    return _diff(spark, tables_dir, USERS)


def cdc_diff_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, update and delete events from purchases version 1 to version 2."""
    return _diff(spark, tables_dir, PURCHASES)


def cdc_snapshot_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchases row of version 1 as an initial-load event."""
    events = capture.snapshot_events(staged(spark, tables_dir, PURCHASES, 1), PURCHASES)
    return events.select("op", "after.*")


def snapshot_messages(spark: SparkSession, tables_dir: str, entity: EntitySpec, partitions: int = 4) -> DataFrame:
    """Initial-load messages of ``entity`` at version 1, with log offsets."""
    return capture.publish(_snapshot_events(spark, tables_dir, entity), entity, PREFIX, DATABASE, partitions)


def history_messages(spark: SparkSession, tables_dir: str, entity: EntitySpec, partitions: int = 4) -> DataFrame:
    """Snapshot of version 1 followed by the diff to version 2, as one topic with log offsets."""
    events = _snapshot_events(spark, tables_dir, entity).unionByName(_diff_events(spark, tables_dir, entity))
    return capture.publish(events, entity, PREFIX, DATABASE, partitions)


def _snapshot_events(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    return capture.snapshot_events(staged(spark, tables_dir, entity, 1), entity).select(
        "op", "message_key", "before", "after", F.lit(VERSION_TIMES_MS[1]).alias("ts_ms"), F.lit(0).alias("phase")
    )


def _diff_events(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    return _version_diff(spark, tables_dir, entity).select(
        "op", "message_key", "before", "after", F.lit(VERSION_TIMES_MS[2]).alias("ts_ms"), F.lit(1).alias("phase")
    )


def write_initial_snapshot(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    """Write each table's initial-load messages, with log offsets, as a topic table.

    The folders are new for each call, below ``root``; a replication can start
    from any of them.  Returns their paths.
    """
    attempt = f"{root}/topics/attempt={uuid.uuid4().hex[:12]}"

    def write(e: EntitySpec) -> str:
        path = f"{attempt}/{e.name}"
        snapshot_messages(spark, tables_dir, e).write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        return list(pool.map(write, ENTITIES.values()))


def capture_initial_snapshot(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Initial-load messages for every version-1 row of the four staging tables."""
    configure(spark)
    paths = write_initial_snapshot(spark, tables_dir, work_dir(spark, "initial-snapshot", work))
    return spark.read.parquet(*paths).select(*MESSAGE_COLUMNS)


def capture_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that turn version 1 of each staging table into version 2."""
    out = None
    for e in ENTITIES.values():
        events = _diff_events(spark, tables_dir, e)
        part = capture.envelope_messages(events, e, PREFIX, DATABASE).select(*MESSAGE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def end_to_end(spark: SparkSession, tables_dir: str, entity: EntitySpec, work: str | None = None) -> DataFrame:
    """Capture ``entity``'s staging versions into a topic table, then replicate it.

    The messages are written as an intermediate topic table; the serving
    table is built from it by the streaming replication.
    """
    configure(spark)
    root = work_dir(spark, f"end-to-end-{entity.name}", work)
    topic_path = f"{root}/topics/{entity.name}"
    history_messages(spark, tables_dir, entity).drop("op", "message_key").write.mode("overwrite").parquet(topic_path)
    return replicate_to(spark, topic_path, entity, root).read()


def end_to_end_users(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Users staging versions through capture, decoding and serving."""
    return end_to_end(spark, tables_dir, USERS, work)


def end_to_end_purchases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Purchases staging versions through capture, decoding and serving."""
    return end_to_end(spark, tables_dir, PURCHASES, work)


# What some of these jobs return, stated in DuckDB SQL over the landed tables.
def _diff_sql(entity: EntitySpec) -> str:
    others = sorted(c for c in entity.columns if c != entity.key)
    checks = ", ".join(f"CASE WHEN o.\"{c}\" IS DISTINCT FROM n.\"{c}\" THEN '{c}' END" for c in others)
    table = f"staged_{entity.name}"
    changed = f"list_sort(list_filter([{checks}], lambda x: x IS NOT NULL))"
    return f"""
WITH o AS (SELECT DISTINCT * EXCLUDE (version) FROM {table} WHERE version = 1),
     n AS (SELECT DISTINCT * EXCLUDE (version) FROM {table} WHERE version = 2),
     j AS (SELECT coalesce(o.{entity.key}, n.{entity.key}) AS {entity.key},
                  CASE WHEN o.{entity.key} IS NULL THEN 'c' WHEN n.{entity.key} IS NULL THEN 'd'
                       WHEN len({changed}) > 0 THEN 'u' END AS op,
                  {changed} AS changed
           FROM o FULL OUTER JOIN n ON o.{entity.key} = n.{entity.key})
SELECT {entity.key}, op, CASE WHEN op = 'u' THEN changed END AS changed FROM j WHERE op IS NOT NULL
"""


VERSION_DIFF_USERS_SQL = _diff_sql(USERS)
VERSION_DIFF_PURCHASES_SQL = _diff_sql(PURCHASES)
SNAPSHOT_PURCHASES_SQL = """
SELECT 'r' AS op, purchase_id, user_id, product, unit_price, quantity, total, "timestamp"
FROM staged_purchases WHERE version = 1
"""


def _end_to_end_sql(entity: EntitySpec, to_serving: str) -> str:
    table = f"staged_{entity.name}"
    return f"""
WITH v2 AS (SELECT DISTINCT * EXCLUDE (version) FROM {table} WHERE version = 2),
v1 AS (SELECT DISTINCT * EXCLUDE (version) FROM {table} WHERE version = 1
       AND {entity.key} NOT IN (SELECT {entity.key} FROM v2))
SELECT {to_serving} FROM (SELECT * FROM v2 UNION ALL SELECT * FROM v1) r
"""


END_TO_END_USERS_SQL = _end_to_end_sql(USERS, ", ".join(USERS.columns))
END_TO_END_PURCHASES_SQL = _end_to_end_sql(
    PURCHASES,
    'purchase_id, user_id, product, CAST(unit_price AS DOUBLE) AS unit_price, quantity, '
    'CAST(total AS DOUBLE) AS total, "timestamp"',
)
