from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.operators.upsert import partial_upsert

SCHEMA = "k string, name string, email string"


def _apply_one_by_one(current, incoming):
    """The row-at-a-time rule: insert a new key whole, else change only the email."""
    table = {k: [k, n, e] for k, n, e in current}
    for k, n, e, _ in sorted(incoming, key=lambda r: r[3]):
        if k in table:
            table[k][2] = e
        else:
            table[k] = [k, n, e]
    return sorted(tuple(v) for v in table.values())


def _bulk(spark, current, incoming, broadcast_keys_up_to=None):
    cur = spark.createDataFrame(current, SCHEMA)
    inc = spark.createDataFrame(incoming, SCHEMA + ", seq long")
    out = partial_upsert(cur, inc, "k", "email", ("seq",), broadcast_keys_up_to=broadcast_keys_up_to)
    return sorted(tuple(r) for r in out.collect())


def test_first_row_stays_and_the_email_takes_the_last_value(spark):
    incoming = [("k", "Ann", "a@x", 1), ("k", "Bea", "b@x", 2)]
    assert _bulk(spark, [], incoming) == [("k", "Ann", "b@x")]
    one = _bulk(spark, [], incoming[:1])
    assert _bulk(spark, one, incoming[1:]) == [("k", "Ann", "b@x")]


def test_an_incoming_null_overwrites(spark):
    incoming = [("k", None, "a@x", 1), ("k", "Bea", None, 2)]
    assert _bulk(spark, [], incoming) == [("k", None, None)]


def test_total_is_never_recomputed(spark):
    cur = spark.createDataFrame([], "pid string, unit_price int, quantity int, total int")
    inc = spark.createDataFrame([("p", 50, 1, 50, 1), ("p", 50, 3, 150, 2)], "pid string, unit_price int, quantity int, total int, seq long")
    assert [tuple(r) for r in partial_upsert(cur, inc, "pid", "total").collect()] == [("p", 50, 1, 150)]


names = st.sampled_from(["Ann", "Bea", None])
emails = st.sampled_from(["a@x", "b@x", None])
keys = st.sampled_from(["k1", "k2", "k3"])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(keys, names, emails), max_size=3, unique_by=lambda r: r[0]),
    st.lists(st.tuples(keys, names, emails), max_size=8),
    st.integers(0, 8),
)
def test_bulk_upsert_equals_row_by_row_for_any_batch_split(spark, current, rows, split):
    incoming = [(k, n, e, i) for i, (k, n, e) in enumerate(rows)]
    expected = _apply_one_by_one(current, incoming)
    assert _bulk(spark, current, incoming) == expected
    assert _bulk(spark, current, incoming, broadcast_keys_up_to=10) == expected
    first = _bulk(spark, current, incoming[:split], broadcast_keys_up_to=10)
    assert _bulk(spark, first, incoming[split:]) == expected
