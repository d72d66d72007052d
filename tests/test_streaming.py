"""Streams against batch results, across restarts and re-delivered input."""

import os
import tempfile

from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, PURCHASES
from rowtide.operators import envelope
from rowtide.plans import streams
from rowtide.plans.serving import replicate_to, serving_rows, start_all
from rowtide.sources.messages import message_stream
from rowtide.sources.staging_tables import load_bundles
from rowtide.streaming.dashboard import hourly_totals
from rowtide.streaming.dedup import first_rows
from rowtide.streaming.ingest import StagingVersions, bundle_stream
from rowtide.streaming.replicate import await_all
from tests.builders import message, messages_df, purchase, wrapped
from tests.compare import spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _purchase_log(spark):
    return spark.read.parquet(f"{SMALL}/change_messages.parquet").filter(
        F.col("topic") == "src01.profile_store.purchases"
    )


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replication_survives_restart_and_redelivery(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = _purchase_log(spark)
    early = log.filter(F.col("offset") < 20)
    late = log.filter(F.col("offset") >= 20)
    early.coalesce(1).write.parquet(f"{root}/landing/a")
    replicate_to(spark, f"{root}/landing/*/*.parquet", PURCHASES, f"{root}/job", max_files_per_trigger=1)
    # As if the driver stopped after the sink wrote its last batch but before the commit.
    _drop_last_commit(f"{root}/job/checkpoints/purchases")
    late.coalesce(1).write.parquet(f"{root}/landing/b")
    early.coalesce(1).write.parquet(f"{root}/landing/c")
    table = replicate_to(spark, f"{root}/landing/*/*.parquet", PURCHASES, f"{root}/job", max_files_per_trigger=1)
    assert spark_rows(table.read()) == spark_rows(serving_rows(spark, SMALL, PURCHASES))


def test_first_row_wins_across_restarts(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = f"{tables}/work"
    first = [message(wrapped(after=purchase(pid="a", product="old")), 5)]
    messages_df(spark, first).write.mode("append").parquet(f"{tables}/change_messages.parquet")
    streams.stream_dedup_purchases(spark, tables, work=work)
    later = [
        message(wrapped(after=purchase(pid="a", product="new")), 9),
        message(wrapped(after=purchase(pid="b", product="x")), 10),
    ]
    messages_df(spark, later).write.mode("append").parquet(f"{tables}/change_messages.parquet")
    got = streams.stream_dedup_purchases(spark, tables, work=work)
    assert sorted((r["purchase_id"], r["product"]) for r in got.collect()) == [("a", "old"), ("b", "x")]


def test_hourly_revenue_stream_equals_the_batch_aggregation(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.revenue_per_hour_stream(spark, SMALL, work=work)
    decoded = envelope.after_images(_purchase_log(spark), PURCHASES)
    expected = hourly_totals(first_rows(decoded, "purchase_id"))
    assert spark_rows(got) == spark_rows(expected)
    again = streams.revenue_per_hour_stream(spark, SMALL, work=work)
    assert spark_rows(again) == spark_rows(expected)


def test_a_purchase_moved_to_an_earlier_hour_by_a_retried_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(*rows):
        if rows:
            messages_df(spark, list(rows)).write.mode("append").parquet(f"{root}/change_messages.parquet")
        return [tuple(r)[1:] for r in streams.revenue_per_hour_stream(spark, root, work=f"{root}/job").collect()]

    hour = 3_600_000
    assert run(message(wrapped(after=purchase(ts=10 * hour)), 5)) == [(1, 2000.0)]
    # An earlier message of the same purchase arrives later, and its batch is written but not committed.
    assert run(message(wrapped(after=purchase(ts=8 * hour, total="AYag")), 3)) == [(1, 1000.0)]
    _drop_last_commit(f"{root}/job/checkpoints/revenue_per_hour")
    assert run() == [(1, 1000.0)]


def test_ingest_stream_in_runs_equals_one_load(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bundles = spark.read.parquet(f"{SMALL}/bundles.parquet")
    initial = {}
    for e in ENTITIES.values():
        staged = spark.read.parquet(f"{SMALL}/staged_{e.name}.parquet")
        path = f"{root}/initial/{e.name}"
        staged.filter("version = 2").select(*e.columns).dropDuplicates([e.key]).write.parquet(path)
        initial[e.name] = path
    current = {n: spark.read.parquet(p) for n, p in initial.items()}
    whole = load_bundles(spark, bundles, current, f"{root}/whole")
    versions = StagingVersions(spark, f"{root}/staging", initial, f"{root}/checkpoints/ingest")
    bounds = [0, 8, 16, 10**9]
    for run in range(2):
        for i in range(run * 2, run * 2 + 2):
            part = bundles.filter((F.col("seq") > bounds[i]) & (F.col("seq") <= bounds[i + 1])) if i < 3 else None
            if part is not None:
                part.coalesce(1).write.parquet(f"{root}/landing/chunk={i}")
        stream = bundle_stream(spark, f"{root}/landing/*/*.parquet", bundles.schema)
        await_all([versions.start(stream)])
    for name in ENTITIES:
        assert spark_rows(versions.read_latest(name)) == spark_rows(spark.read.parquet(whole[name]))


def test_bounded_dedup_drops_repeats_within_the_watermark(spark):
    import datetime as dt

    from rowtide.streaming.dedup import drop_repeats_within

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2026, 3, 2)
    rows = [
        ("a", "x", t0, 1),
        ("a", "x", t0, 1),
        ("a", "y", t0 + dt.timedelta(minutes=1), 3),
        ("a", "x", t0 + dt.timedelta(minutes=2), 4),
    ]
    schema = "k string, v string, event_time timestamp, offset long"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/in/a")
    stream = spark.readStream.schema(schema).parquet(f"{root}/in/*")
    query = (
        drop_repeats_within(stream, "event_time", "1 hour", ["offset"])
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/ck")
        .trigger(availableNow=True)
        .start()
    )
    await_all([query])
    got = sorted((r["k"], r["v"]) for r in spark.read.parquet(f"{root}/out").collect())
    # The message delivered twice comes once; the change back to x stays.
    assert got == [("a", "x"), ("a", "x"), ("a", "y")]


def test_files_with_old_dates_are_still_read(spark):
    import os
    import time

    from rowtide.sources.messages import message_stream
    from tests.builders import message, messages_df

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run() -> set[int]:
        query = (
            message_stream(spark, f"{root}/log")
            .writeStream.format("parquet")
            .option("path", f"{root}/out")
            .option("checkpointLocation", f"{root}/ck")
            .trigger(availableNow=True)
            .start()
        )
        await_all([query])
        return {r["offset"] for r in spark.read.parquet(f"{root}/out").collect()}

    messages_df(spark, [message("{}", 1)]).coalesce(1).write.parquet(f"{root}/log")
    assert run() == {1}
    messages_df(spark, [message("{}", 2)]).coalesce(1).write.mode("append").parquet(f"{root}/log")
    ten_days_ago = time.time() - 10 * 86400
    for name in os.listdir(f"{root}/log"):
        os.utime(f"{root}/log/{name}", (ten_days_ago, ten_days_ago))
    assert run() == {1, 2}


def test_retried_ingest_batch_loads_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bundles = spark.read.parquet(f"{SMALL}/bundles.parquet")
    initial = {}
    for e in ENTITIES.values():
        staged = spark.read.parquet(f"{SMALL}/staged_{e.name}.parquet")
        path = f"{root}/initial/{e.name}"
        staged.filter("version = 2").select(*e.columns).dropDuplicates([e.key]).write.parquet(path)
        initial[e.name] = path
    current = {n: spark.read.parquet(p) for n, p in initial.items()}
    whole = load_bundles(spark, bundles, current, f"{root}/whole")
    versions = StagingVersions(spark, f"{root}/staging", initial, f"{root}/checkpoints/ingest")
    bundles.filter("seq <= 10").coalesce(1).write.parquet(f"{root}/landing/a")
    bundles.filter("seq > 10").coalesce(1).write.parquet(f"{root}/landing/b")
    await_all([versions.start(bundle_stream(spark, f"{root}/landing/*/*.parquet", bundles.schema))])
    # As if the run failed after writing its last version but before committing it.
    _drop_last_commit(f"{root}/checkpoints/ingest")
    await_all([versions.start(bundle_stream(spark, f"{root}/landing/*/*.parquet", bundles.schema))])
    for name in ENTITIES:
        assert spark_rows(versions.read_latest(name)) == spark_rows(spark.read.parquet(whole[name]))


def test_topic_partitioned_log_replicates_like_the_flat_one(spark):
    from rowtide.sources.messages import land_by_topic, topic_stream
    from rowtide.streaming.replicate import serving_events, serving_table, start_replication

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_by_topic(spark.read.parquet(f"{SMALL}/change_messages.parquet"), f"{root}/log")
    stream = topic_stream(spark, f"{root}/log", "src01.profile_store.purchases", partitioned_by_topic=True)
    table = serving_table(spark, f"{root}/serving", PURCHASES)
    await_all([start_replication(serving_events(stream, PURCHASES), table, f"{root}/ck")])
    assert spark_rows(table.read()) == spark_rows(serving_rows(spark, SMALL, PURCHASES))


def test_feeds_with_another_prefix_replicate_from_a_stream_until_stopped(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [
        message(wrapped(after=purchase(pid="a")), 1, topic="eu7.shop.purchases"),
        message(wrapped(after=purchase(pid="b")), 2),  # on the built-in topic
    ]
    messages_df(spark, rows).write.parquet(f"{root}/log")
    stream = message_stream(spark, f"{root}/log")
    table = replicate_to(spark, stream, PURCHASES, f"{root}/one", topic="eu7.shop.purchases")
    assert [r["purchase_id"] for r in table.read().collect()] == ["a"]

    tables, queries = start_all(spark, stream, f"{root}/all", prefix="eu7", database="shop", every="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
        assert [r["purchase_id"] for r in tables["purchases"].read().collect()] == ["a"]
    finally:
        for query in queries:
            query.stop()
