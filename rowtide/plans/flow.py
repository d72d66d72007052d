"""The whole flow in one run: landed replies and requests to serving tables."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, PURCHASES, EntitySpec
from rowtide.operators import capture
from rowtide.plans.common import DATABASE, PREFIX, work_dir
from rowtide.plans.ingest import bundles_from_responses
from rowtide.plans.serving import start_all
from rowtide.session import configure
from rowtide.sources.staging_tables import load_bundles
from rowtide.sources.versions import publish_version, visible_version
from rowtide.streaming.replicate import await_all

# Log offsets of a version start at its number times this.
VERSION_OFFSETS = 1 << 40


def numbered_bundles(bundles: DataFrame) -> DataFrame:
    """Bundles with a ``seq`` that rises by purchase time, then quantity, product and buyer, NULLs first.

    Rows are dealt to tasks by ranges of that order and numbered there, so the
    numbers have gaps, but no task sees them all.
    """
    order = ["purchase.timestamp", "purchase.quantity", "purchase.product", "purchase.user_id", "purchase.purchase_id"]
    return bundles.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("seq", F.monotonically_increasing_id())


def capture_load(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], version: int, topics: str) -> None:
    """Append what a load changed to the log below ``topics``, one folder per topic."""

    def write(entity: EntitySpec) -> None:
        events = capture.diff_changes(old[entity.name], new[entity.name], entity).select(
            "op", "message_key", "before", "after", F.unix_millis(F.current_timestamp()).alias("ts_ms"), F.lit(0).alias("phase")
        )
        messages = capture.publish(events, entity, PREFIX, DATABASE).drop("op", "message_key")
        placed = messages.withColumn("offset", F.col("offset") + F.lit(version * VERSION_OFFSETS))
        placed.write.mode("append").partitionBy("topic").parquet(topics)

    # One after the other: appends to one folder share its temporary files.
    for e in ENTITIES.values():
        write(e)


def api_to_serving(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Landed replies and purchase requests through bundles, staging and capture into the serving tables.

    Below the work folder it leaves, per run, the refused replies and refused
    bundles with their reasons, the staging tables as a published version, the
    change messages by topic, and the four serving tables.  A further run on the
    folder loads onto the last version and captures only what that changes.
    Returns the served purchases with the buyer's email and country.
    """
    configure(spark)
    root = work_dir(spark, "api-to-serving", work)
    run = f"{root}/runs/{uuid.uuid4().hex[:12]}"
    bundles_from_responses(spark, tables_dir, work=run)
    numbered_bundles(spark.read.parquet(f"{run}/bundles").select("user", "purchase")).write.parquet(f"{run}/numbered")
    last = visible_version(spark, f"{root}/staging")
    version = 1 if last is None else last[0] + 1

    def tables(path: str | None) -> dict[str, DataFrame]:
        empty = path is None
        return {
            e.name: spark.createDataFrame([], e.staging_schema()) if empty else spark.read.parquet(f"{path}/{e.name}") for e in ENTITIES.values()
        }

    old = tables(last and last[1])
    load_bundles(spark, spark.read.parquet(f"{run}/numbered"), old, f"{run}/staging")
    capture_load(spark, old, tables(f"{run}/staging"), version, f"{root}/topics")
    publish_version(spark, f"{root}/staging", version, f"{run}/staging")
    served, queries = start_all(spark, f"{root}/topics", root)
    await_all(queries)
    emails = served["users"].read().select("user_id", "email")
    countries = served["locations"].read().select("user_id", "country")
    purchases = served["purchases"].read()
    return purchases.join(emails, "user_id", "left").join(countries, "user_id", "left").select(*PURCHASES.columns, "email", "country")
