"""Approximate jobs against exact answers, and captured messages decoded back."""

import bisect
import tempfile

from pyspark.sql import functions as F

from rowtide.entities import ENTITIES
from rowtide.functions.wire import json_string, millis_to_time, money_from_wire
from rowtide.operators import envelope
from rowtide.plans import capture, feeds, serving
from rowtide.plans.serving import replicate_to, serving_rows
from tests.compare import spark_rows
from tests.conftest import data_dir

D = data_dir("sf0.01")


def _rank_ok(values, v, q):
    """``v`` is one of ``values`` and one of its ranks is within 1% of q*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    tolerance = max(0.01 * n, 1.0)
    return any(abs(r - target) <= tolerance for r in (lo, hi - 1, min(max(target, lo), hi - 1)))


def test_buyers_per_day_within_five_percent(spark):
    got = {r["day"]: r["buyers"] for r in feeds.buyers_per_day_approx(spark, D).collect()}
    exact = (
        feeds.first_purchases(spark, D)
        .filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count_distinct("user_id").alias("n"))
    )
    want = {r["day"]: r["n"] for r in exact.collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_order_value_quantiles_hold_their_rank(spark):
    totals = {}
    for r in serving_rows(spark, D, ENTITIES["purchases"]).filter("total IS NOT NULL").collect():
        totals.setdefault(r["product"], []).append(r["total"])
    got = serving.order_value_quantiles_approx(spark, D).collect()
    assert {r["product"] for r in got} == set(totals)
    for r in got:
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(totals[r["product"]], r[col], q)


def test_feed_lag_quantiles_hold_their_rank(spark):
    lags = {}
    changes = feeds.feed_changes(spark, D).filter("ts_ms IS NOT NULL")
    for r in changes.select("topic", (F.unix_millis("log_time") - F.col("ts_ms")).alias("lag")).collect():
        lags.setdefault(r["topic"], []).append(r["lag"])
    for r in feeds.feed_lag_quantiles_approx(spark, D).collect():
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(lags[r["topic"]], r[col], q)


def _decoded_back(spark, messages, entity):
    framed = messages.filter(F.col("topic") == f"src01.profile_store.{entity.name}").select(
        "topic",
        F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "value",
    )
    decoded = envelope.decode_wrapped(framed, entity).filter(F.col("after").isNotNull())
    cols = []
    for f in entity.fields:
        c = F.col(f"after.{f.name}")
        if f.kind == "money":
            c = money_from_wire(json_string(c))
        elif f.kind == "time":
            c = millis_to_time(c)
        cols.append(c.alias(f.name))
    return decoded.select(*cols)


def test_initial_snapshot_decodes_back_to_the_staged_rows(spark):
    messages = capture.capture_initial_snapshot(spark, D)
    for entity in ENTITIES.values():
        staged = spark.read.parquet(f"{D}/staged_{entity.name}.parquet").filter("version = 1").select(*entity.columns)
        assert spark_rows(_decoded_back(spark, messages, entity)) == spark_rows(staged.distinct())


def test_version_diff_messages_carry_new_rows_and_tombstones(spark):
    messages = capture.capture_version_diff(spark, D)
    for entity in ENTITIES.values():
        table = spark.read.parquet(f"{D}/staged_{entity.name}.parquet")
        v1 = table.filter("version = 1").select(*entity.columns).distinct()
        v2 = table.filter("version = 2").select(*entity.columns).distinct()
        changed_or_new = v2.exceptAll(v1)
        assert spark_rows(_decoded_back(spark, messages, entity)) == spark_rows(changed_or_new)
        mine = messages.filter(F.col("topic") == f"src01.profile_store.{entity.name}")
        deletes = mine.filter("op = 'd'").count()
        assert mine.filter("value IS NULL AND op IS NULL").count() == deletes
        assert deletes == v1.select(entity.key).subtract(v2.select(entity.key)).count()


def test_published_history_has_a_log_order(spark):
    from rowtide.entities import PURCHASES

    msgs = capture.history_messages(spark, D, PURCHASES).collect()
    by_partition = {}
    for m in msgs:
        by_partition.setdefault(m["partition"], []).append(m)
    for rows in by_partition.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == list(range(len(rows)))
        phases = [0 if r["op"] == "r" else 1 for r in rows]
        assert phases == sorted(phases)
        for i, r in enumerate(rows):
            if r["op"] == "d":
                assert rows[i + 1]["value"] is None and rows[i + 1]["message_key"] == r["message_key"]


def test_snapshot_topics_have_rising_offsets_and_can_be_replicated(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, entity in zip(capture.write_initial_snapshot(spark, D, root), ENTITIES.values(), strict=True):
        log = spark.read.parquet(path)
        rows, positions = log.count(), log.select("partition", "offset").distinct().count()
        assert rows == positions > 0
        served = replicate_to(spark, path, entity, f"{root}/served").read()
        assert served.count() == log.select("message_key").distinct().count()
