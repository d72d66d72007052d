import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.entities import PURCHASES, USERS
from rowtide.operators import envelope
from rowtide.operators.keyed import (
    clean_entity,
    latest_applying_deletes,
    latest_by_key,
    next_order,
    previous_max,
    required_filter,
)
from tests.builders import message, messages_df, purchase, user, wrapped


def _latest(spark, rows):
    df = messages_df(spark, rows)
    return {r["purchase_id"]: r for r in latest_by_key(envelope.after_images(df, PURCHASES), "purchase_id").collect()}


def _latest_deletes(spark, rows):
    events = envelope.change_events(messages_df(spark, rows), PURCHASES).drop("topic", "log_time", "op", "ts_ms")
    return {r["purchase_id"]: r for r in latest_applying_deletes(events, "purchase_id").collect()}


def test_highest_offset_wins_whatever_the_file_order(spark):
    rows = [
        message(wrapped(after=purchase(qty=2), ts_ms=5), 2),
        message(wrapped(after=purchase(qty=1), ts_ms=5), 1),
    ]
    assert _latest(spark, rows)["p-1"]["quantity"] == 2


def test_a_delete_keeps_the_row_unless_deletes_apply(spark):
    rows = [
        message(wrapped(after=purchase()), 1),
        message(wrapped(after=None, before=purchase(), op="d"), 2),
        message(None, 3),
    ]
    assert "p-1" in _latest(spark, rows)
    assert "p-1" not in _latest_deletes(spark, rows)


def test_recreated_key_shows_the_second_create(spark):
    rows = [
        message(wrapped(after=purchase(qty=1)), 1),
        message(wrapped(after=None, before=purchase(qty=1), op="d"), 2),
        message(None, 3),
        message(wrapped(after=purchase(qty=4)), 4),
    ]
    assert _latest(spark, rows)["p-1"]["quantity"] == 4
    assert _latest_deletes(spark, rows)["p-1"]["quantity"] == 4


def test_cleaning_filters_before_taking_the_first_row(spark):
    rows = [
        message(wrapped(after=user(email=None)), 1, topic="src01.profile_store.users"),
        message(wrapped(after=user(email="b@x")), 2, topic="src01.profile_store.users"),
        message(wrapped(after=user(email="c@x")), 3, topic="src01.profile_store.users"),
    ]
    decoded = envelope.after_images(messages_df(spark, rows), USERS)
    got = clean_entity(decoded, USERS).collect()
    assert [(r["offset"], r["email"]) for r in got] == [(2, "b@x")]


def test_required_filter_drops_null_and_nan_and_keeps_empty(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "x", float("nan")), (3, "", 2.0)], "id int, s string, d double")
    assert [r["id"] for r in required_filter(df, ["s", "d"]).collect()] == [3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 50))), max_size=30))
def test_blockwise_scans_equal_a_brute_force_scan(spark, items):
    seen, rows = set(), []
    for key, order, value in items:
        if (key, order) not in seen:
            seen.add((key, order))
            rows.append((f"k{key}", order, value))
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {
        (r["k"], r["o"]): (r["previous_max"], r["next_order"])
        for r in next_order(previous_max(df, ["k"], "o", "v", block=4), ["k"], "o", block=4).collect()
    }
    for k, o, _ in rows:
        earlier = [v for kk, oo, v in rows if kk == k and oo < o and v is not None]
        later = [oo for kk, oo, _ in rows if kk == k and oo > o]
        assert got[(k, o)] == (max(earlier) if earlier else None, min(later) if later else None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 1000)), max_size=40, unique=True))
def test_sequence_numbers_are_dense_and_ordered(spark, items):
    from rowtide.operators.keyed import sequence_numbers

    df = spark.createDataFrame(items, "g int, spread int, o int")
    got = sequence_numbers(df, ["g"], ["o"], "spread", out="n").collect()
    for g in {r["g"] for r in got}:
        rows = sorted((r["spread"], r["o"], r["n"]) for r in got if r["g"] == g)
        assert [n for _, _, n in rows] == list(range(len(rows)))


def test_dedup_by_key_keeps_one_row_per_key(spark):
    from rowtide.operators.keyed import dedup_by_key

    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, "z")], "k string, o int, v string")
    assert sorted(tuple(r) for r in dedup_by_key(df, "k", ["o"]).collect()) == [("a", 1, "y"), ("b", 5, "z")]
    assert dedup_by_key(df, "k").count() == 2
