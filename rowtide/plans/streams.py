"""Streaming jobs over the landed message log and landed bundles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, PURCHASES, USERS
from rowtide.operators import envelope
from rowtide.operators.keyed import required_filter
from rowtide.plans import duck
from rowtide.plans.common import messages_path, topic_of, work_dir
from rowtide.plans.serving import serving_rows
from rowtide.session import configure
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.messages import topic_stream
from rowtide.sources.store_export import export_keyed
from rowtide.streaming.dashboard import HourlyRevenue
from rowtide.streaming.dedup import drop_repeats_within, start_first_rows, use_rocksdb_state
from rowtide.streaming.replicate import await_all


def topic_messages(
    spark: SparkSession, tables_dir: str, topic: str = topic_of(PURCHASES), work: str | None = None
) -> DataFrame:
    """One topic copied from the message log by a stream from its earliest offset.

    The file sink records committed files in its own log, so a restart on the
    same checkpoint continues after the last processed offset.
    """
    configure(spark)
    root = work_dir(spark, "topic-messages", work)
    query = (
        topic_stream(spark, messages_path(tables_dir), topic)
        .writeStream.format("parquet")
        .option("path", f"{root}/topic")
        .option("checkpointLocation", f"{root}/checkpoints/topic")
        .trigger(availableNow=True)
        .start()
    )
    await_all([query])
    return spark.read.parquet(f"{root}/topic")


def _first_row_stream(spark, tables_dir, entity, required, root, keep_columns):
    use_rocksdb_state(spark)
    stream = topic_stream(spark, messages_path(tables_dir), topic_of(entity))
    rows = envelope.change_rows(stream, entity).select("partition", "offset", *entity.columns)
    rows = required_filter(rows, required)
    schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
        + list(entity.serving_schema().fields)
    )
    table = KeyedTable(spark, f"{root}/serving/{entity.name}", entity.key, schema, keep="first")
    query = start_first_rows(rows, entity.key, table, f"{root}/checkpoints/{entity.name}")
    await_all([query])
    return table.read().select(*keep_columns)


def stream_dedup_purchases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Purchases stream letting each purchase_id through once: its first valid row.

    Rows without a user_id are dropped first; the seen keys live in the
    query's state store and survive restarts.
    """
    configure(spark)
    root = work_dir(spark, "stream-dedup-purchases", work)
    cols = ["partition", "offset", *PURCHASES.columns]
    return _first_row_stream(spark, tables_dir, PURCHASES, ["purchase_id", "user_id"], root, cols)


def replicate_users_cleaned(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Users replicated with cleaning on: email required, the first row per key kept for ever."""
    configure(spark)
    root = work_dir(spark, "replicate-users-cleaned", work)
    return _first_row_stream(spark, tables_dir, USERS, ["user_id", "email"], root, USERS.columns)


def revenue_per_hour_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Streaming purchases and revenue per hour of purchase time, each purchase once."""
    configure(spark)
    root = work_dir(spark, "revenue-per-hour", work)
    stream = topic_stream(spark, messages_path(tables_dir), topic_of(PURCHASES))
    purchases = envelope.change_rows(stream, PURCHASES)
    dashboard = HourlyRevenue(spark, f"{root}/dashboard")
    await_all([dashboard.start(purchases, f"{root}/checkpoints/revenue_per_hour")])
    return dashboard.read()


def stream_dedup_bounded_state(
    spark: SparkSession, tables_dir: str, delay: str = "2 days", work: str | None = None
) -> DataFrame:
    """Users changes with repeats dropped, dedup state bounded by an event-time watermark.

    A repeat is a message delivered again at the same log position; a user who
    changes a value and changes it back keeps both changes.  The event time is
    the log's append time, and state for a position is released once the
    watermark passes it by ``delay``.
    """
    configure(spark)
    use_rocksdb_state(spark)
    root = work_dir(spark, "stream-dedup-bounded", work)
    stream = topic_stream(spark, messages_path(tables_dir), topic_of(USERS))
    rows = envelope.change_rows(stream, USERS).select(
        "partition",
        "offset",
        F.col("log_time").alias("event_time"),
        *USERS.columns,
    )
    deduped = drop_repeats_within(rows, "event_time", delay, ["partition", "offset"])
    query = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/changes")
        .option("checkpointLocation", f"{root}/checkpoints/changes")
        .trigger(availableNow=True)
        .start()
    )
    await_all([query])
    return spark.read.parquet(f"{root}/changes")


def serving_store_export(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Export the four serving tables into a keyed store; report rows per table there.

    The four exports are independent jobs and are submitted together.
    """
    configure(spark)
    root = work_dir(spark, "store-export", work)

    def export(e):
        return export_keyed(serving_rows(spark, tables_dir, e), e, f"{root}/store/{e.name}")

    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        tables = dict(zip(ENTITIES, pool.map(export, ENTITIES.values())))
    out = None
    for name, table in tables.items():
        part = table.read().select(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("exported_rows"))
        out = part if out is None else out.unionByName(part)
    return out


# What the stream jobs end with, stated in DuckDB SQL over the landed tables.
FIRST_VALID_PURCHASES_SQL = duck.first(PURCHASES, ["purchase_id", "user_id"])
FIRST_VALID_USERS_SQL = duck.first(USERS, ["user_id", "email"], with_position=False)
REVENUE_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, count(*) AS purchases, CAST(sum(CAST(total AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM ({duck.first(PURCHASES)}) f WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""
PURCHASES_TOPIC_SQL = "SELECT * FROM change_messages WHERE topic = 'src01.profile_store.purchases'"
