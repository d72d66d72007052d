import datetime as dt
from decimal import Decimal

from rowtide.entities import PURCHASES
from rowtide.operators import capture, envelope
from rowtide.operators.keyed import latest_applying_deletes, latest_by_key

SCHEMA = PURCHASES.staging_schema()
T = dt.datetime(2026, 3, 5, 10, 0, 0)


def _row(pid, total="10.00", user="u-1", qty=1):
    return (pid, user, "Laptop", Decimal("10.00"), qty, None if total is None else Decimal(total), T)


OLD = [_row("same"), _row("to-null"), _row("gone"), _row("neg", "-5.25"), _row("changed")]
NEW = [_row("same"), _row("to-null", None), _row("new", "99999999.99"), _row("neg", "-5.25"), _row("changed", qty=3)]


def _diff(spark):
    old = spark.createDataFrame(OLD, SCHEMA)
    new = spark.createDataFrame(NEW, SCHEMA)
    return old, new, {r["message_key"]: r for r in capture.diff_changes(old, new, PURCHASES).collect()}


def test_diff_ops_and_changed_columns(spark):
    _, _, d = _diff(spark)
    assert {k: r["op"] for k, r in d.items()} == {"to-null": "u", "gone": "d", "new": "c", "changed": "u"}
    assert d["to-null"]["changed"] == ["total"]
    assert d["changed"]["changed"] == ["quantity"]
    assert d["new"]["changed"] is None and d["gone"]["changed"] is None


def test_applying_the_diff_to_old_gives_new(spark):
    _, _, d = _diff(spark)
    table = {r[0]: r for r in OLD}
    for key, ev in d.items():
        if ev["op"] == "d":
            del table[key]
        else:
            table[key] = tuple(ev["after"])
    assert sorted(table.values()) == sorted(NEW)


def _published(spark):
    old, new, _ = _diff(spark)
    from pyspark.sql import functions as F

    snap = capture.snapshot_events(old, PURCHASES).select(
        "op", "message_key", "before", "after", F.lit(1).cast("long").alias("ts_ms"), F.lit(0).alias("phase")
    )
    diff = capture.diff_changes(old, new, PURCHASES).select(
        "op", "message_key", "before", "after", F.lit(2).cast("long").alias("ts_ms"), F.lit(1).alias("phase")
    )
    return capture.publish(snap.unionByName(diff), PURCHASES, partitions=3)


def test_publish_puts_a_tombstone_right_after_each_delete(spark):
    msgs = sorted(_published(spark).collect(), key=lambda r: (r["partition"], r["offset"]))
    for i, m in enumerate(msgs):
        if m["op"] == "d":
            nxt = msgs[i + 1]
            assert nxt["value"] is None and nxt["message_key"] == m["message_key"]
            assert (nxt["partition"], nxt["offset"]) == (m["partition"], m["offset"] + 1)
    offsets = [(m["partition"], m["offset"]) for m in msgs]
    assert len(set(offsets)) == len(offsets)


def test_decoding_published_messages_gives_back_the_staged_rows(spark):
    msgs = _published(spark).drop("op", "message_key")
    served = latest_by_key(envelope.after_images(msgs, PURCHASES), "purchase_id").drop("partition", "offset")
    expected_rows = {r[0]: r for r in OLD}
    expected_rows.update({r[0]: r for r in NEW})

    def as_served(r):
        return (r[0], r[1], r[2], float(r[3]), r[4], None if r[5] is None else float(r[5]), r[6])

    assert sorted(tuple(r) for r in served.collect()) == sorted(as_served(r) for r in expected_rows.values())
    events = envelope.change_events(msgs, PURCHASES).drop("topic", "log_time", "op", "ts_ms")
    applied = latest_applying_deletes(events, "purchase_id").drop("partition", "offset")
    assert sorted(tuple(r) for r in applied.collect()) == sorted(as_served(r) for r in NEW)
