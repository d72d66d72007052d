"""Upkeep jobs: what must hold after them, and cases that the landed tables lack."""

import datetime as dt
import tempfile

import pytest

from rowtide.entities import ENTITIES, PURCHASES, USERS
from rowtide.operators import log_upkeep
from rowtide.operators.keyed import as_of
from rowtide.plans import duck, flow, upkeep
from rowtide.plans.common import staged
from rowtide.plans.serving import serving_rows
from rowtide.sources.versions import read_visible
from tests.builders import message, messages_df, user, wrapped
from tests.compare import duck_connection, duck_rows, spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_compacted_log_serves_the_same_tables(spark):
    work = _folder()
    kept = upkeep.feed_log_compaction(spark, SMALL, work=work)
    for e in ENTITIES.values():
        for deletes in (False, True):
            assert spark_rows(serving_rows(spark, work, e, deletes)) == spark_rows(serving_rows(spark, SMALL, e, deletes))
    assert spark_rows(upkeep.feed_log_compaction(spark, work)) == spark_rows(kept)


def test_repaired_tables_equal_staging_and_need_no_second_repair(spark):
    work = _folder()
    assert {r.action for r in upkeep.serving_repair(spark, SMALL, work=work).collect()} == {"insert", "update", "delete"}
    for e in ENTITIES.values():
        assert spark_rows(read_visible(spark, work, e.name)) == spark_rows(upkeep.as_served(staged(spark, SMALL, e, 2), e))
    assert upkeep.serving_repair(spark, SMALL, work=work).collect() == []


def test_history_leaves_out_what_was_not_published(spark):
    work = _folder()
    before = spark_rows(upkeep.staging_version_history(spark, SMALL, work=work))
    for e in ENTITIES.values():
        staged(spark, SMALL, e, 1).write.parquet(f"{work}/versions/000000000004/attempt=x/{e.name}")
    assert spark_rows(upkeep.version_history(spark, work)) == before
    assert len(before) == 12


@pytest.mark.parametrize("block", [3_600_000, 7])
def test_the_latest_state_not_after_a_row_holds_for_it(spark, block):
    history = [("a", 10, 1, "old"), ("a", 20, 5, "new"), ("a", 20, 4, "tie"), ("a", 30, 2, "late"), (None, 1, 1, "x"), ("a", None, 9, "x")]
    rows = [(1, "a", 9), (2, "a", 10), (3, "a", 20), (4, "a", 20), (5, "a", 10**6), (6, "b", 50), (7, None, 50), (8, "a", None)]
    found = as_of(
        spark.createDataFrame(rows, "id int, k string, at long"),
        spark.createDataFrame(history, "k string, since long, version long, state string"),
        "k", "at", "since", "version", "then", block,
    )
    got = sorted((r.id, r.then and r.then.state) for r in found.collect())
    assert got == [(1, None), (2, "old"), (3, "new"), (4, "new"), (5, "late"), (6, None), (7, None), (8, None)]


def test_drift_names_unknown_missing_and_misfit_fields(spark):
    # Images that depart from the declared columns, made up for the test.
    short = user("k")
    del short["nat"]
    images = [{**user("k"), "dob_age": "old", "Email": "x"}, short, {**user(), "user_id": {"a": 1}}, {**user(), "user_id": None, "new": None}]
    rows = [message(wrapped(after=image), i, topic=USERS.topic()) for i, image in enumerate(images)]
    found = log_upkeep.schema_drift(messages_df(spark, [*rows, rows[0]]), USERS).collect()
    assert sorted((r.field, r.drift, r.messages) for r in found) == [
        ("Email", "unknown", 1), ("dob_age", "misfit", 1), ("nat", "missing", 1), ("new", "unknown", 1), ("user_id", "misfit", 1)
    ]
    assert {r.first_seen for r in found if r.field == "nat"} == {dt.datetime(2026, 3, 2, 0, 0, 1)}


def test_the_whole_flow_serves_complete_purchases_and_repeats_without_change(spark):
    work = _folder()
    first = spark_rows(flow.api_to_serving(spark, SMALL, work=work))
    assert first and len({r[0] for r in first}) == len(first)
    con = duck_connection(SMALL, [])
    con.execute(f"CREATE VIEW bundles AS SELECT * FROM read_parquet('{work}/runs/*/numbered/*.parquet')")
    for name in ENTITIES:
        con.execute(f"CREATE VIEW staged_{name} AS SELECT * FROM read_parquet('{SMALL}/staged_{name}.parquet') WHERE false")
    assert [r[:7] for r in first] == duck_rows(con, duck.upserted(PURCHASES, duck.accepted(PURCHASES)))
    assert all(r[7] is not None or r[8] is not None for r in first)
    order = [tuple((x is not None, x or 0) for x in r) for r in con.execute(
        "SELECT purchase.timestamp, purchase.quantity, purchase.product, purchase.user_id FROM bundles ORDER BY seq").fetchall()]
    assert order == sorted(order)
    logged = spark.read.parquet(f"{work}/topics").count()
    assert spark_rows(flow.api_to_serving(spark, SMALL, work=work)) == first
    assert spark.read.parquet(f"{work}/topics").count() == logged
