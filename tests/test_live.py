"""Jobs that follow the log: any split into batches, late changes, repeated batches."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, LOCATIONS, PURCHASES
from rowtide.plans import live
from rowtide.plans.common import topic_of
from rowtide.plans.serving import serving_rows
from rowtide.streaming.replicate import await_all
from rowtide.streaming.store_sink import FileStore
from tests.builders import message, messages_df, purchase, wrapped
from tests.compare import duck_connection, duck_rows, spark_rows
from tests.conftest import data_dir
from tests.test_streaming import _drop_last_commit

SMALL = data_dir("sf0.001")


def _scattered(spark, files):
    """The small log in some files, rows in no order, and a folder for a job."""
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{SMALL}/change_messages.parquet")
    log.repartition(files, F.xxhash64("offset", "topic")).write.parquet(f"{tables}/change_messages.parquet")
    return tables, f"{tables}/job"


def test_store_holds_the_latest_rows_whatever_the_batches(spark):
    tables, root = _scattered(spark, 4)
    store = FileStore(spark, f"{root}/store")

    def run():
        await_all(live.start_into_store(spark, f"{tables}/change_messages.parquet", store, f"{root}/checkpoints", max_files_per_trigger=1))

    run()
    for name in ("purchases", "users"):
        # As if the run had stopped after the last batch was written and before it was committed.
        _drop_last_commit(f"{root}/checkpoints/{name}")
    run()
    for e in ENTITIES.values():
        assert store.read(e).columns == e.columns
        assert spark_rows(store.read(e)) == spark_rows(serving_rows(spark, SMALL, e))


def test_a_late_change_does_not_replace_a_newer_one_in_the_store(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for offset, product in ((9, "new"), (5, "old")):
        rows = [message(wrapped(after=purchase(pid="a", product=product)), offset)]
        messages_df(spark, rows).write.mode("append").parquet(f"{tables}/change_messages.parquet")
        got = live.replicate_into_store(spark, tables, work=f"{tables}/job")
        assert [r["product"] for r in got.collect()] == ["new"]


@pytest.mark.parametrize("files", [1, 3])
def test_country_totals_are_the_same_for_any_batches(spark, files):
    tables, root = _scattered(spark, files)
    live.live_revenue_by_country(spark, tables, work=root, max_files_per_trigger=1)
    _drop_last_commit(f"{root}/dashboard/checkpoints/country_changes")
    got = spark_rows(live.live_revenue_by_country(spark, tables, work=root, max_files_per_trigger=1))
    assert got == duck_rows(duck_connection(SMALL, ["change_messages"]), live.REVENUE_BY_COUNTRY_SQL)


def test_corrected_purchases_and_moving_buyers_take_amounts_along(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def after(*events):
        rows = [message(wrapped(after=image), offset, topic=topic_of(entity)) for offset, entity, image in events]
        messages_df(spark, rows).write.mode("append").parquet(f"{tables}/change_messages.parquet")
        return sorted(tuple(r) for r in live.live_revenue_by_country(spark, tables, work=f"{tables}/job").collect())

    def lives(country):
        return {"user_id": "u-1", "country": country}

    first = after((3, LOCATIONS, lives("Chile")), (1, PURCHASES, purchase()), (2, PURCHASES, purchase(pid="p-2", total=None)))
    assert first == [("Chile", 2, 1, 2000.0)]
    # A late move changes nothing, a new one takes both purchases along, and one is corrected.
    assert after((1, LOCATIONS, lives("Peru")), (4, PURCHASES, purchase(pid="p-2", total="AYag"))) == [("Chile", 2, 1, 3000.0)]
    assert after((9, LOCATIONS, lives("Cuba")), (8, PURCHASES, purchase(total=None))) == [("Cuba", 2, 1, 1000.0)]


def test_new_topics_and_fields_are_served_without_a_schema(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bare = '{"before":null,"op":"c","after":{"user_id":"x","b":12,"A":" t ","c":null,"d":{"e":1}}}'
    rows = [
        message(wrapped(after={"user_id": 7, "new": "field"}), 3, topic="src01.shop.carts"),
        message(wrapped(after={"user_id": 7, "new": "older"}), 2, topic="src01.shop.carts"),
        message(bare, 1, topic="src01.shop.carts"),
        message(wrapped(after={"user_id": None}), 4, topic="src01.shop.carts"),
        message(wrapped(after={"user_id": {"a": 1}}), 5, topic="src01.shop.carts"),
        message(wrapped(before={"user_id": "x"}, op="d"), 6, topic="src01.shop.carts"),
        message(None, 7, topic="src01.shop.carts"),
        message("{bad", 8, topic="src01.shop.carts"),
        message(wrapped(after={"user_id": "y"}), 9, topic="src02.shop.carts"),
    ]
    messages_df(spark, rows).write.parquet(f"{tables}/change_messages.parquet")
    got = live.replicate_undeclared_topics(spark, tables).orderBy("offset").collect()
    assert [(r.topic, r.entity_key, r.offset) for r in got] == [("src01.shop.carts", "x", 1), ("src01.shop.carts", "7", 3)]
    assert [tuple(f) for f in got[0].fields] == [("A", " t "), ("b", "12"), ("c", None), ("d", '{"e":1}'), ("user_id", "x")]
    schema = T.StructType().add("user_id", "string").add("b", "integer").add("new", "string")
    table, query = live.replicate_topic_as(spark, f"{tables}/change_messages.parquet", "src01.shop.carts", schema, "user_id", f"{tables}/job")
    await_all([query])
    assert sorted(tuple(r) for r in table.read().collect()) == [("7", None, "field"), ("x", 12, None)]
