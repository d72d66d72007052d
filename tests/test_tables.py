"""Keyed tables, compaction, version publication, catalog tables and store export."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, USERS
from rowtide.plans import ingest
from rowtide.sources.catalog import column_listing, ensure_tables
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.store_export import export_keyed
from rowtide.sources.versions import publish_version, read_visible, visible_version
from tests.conftest import data_dir

SCHEMA = "k string, v string"


def _events(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, offset long, partition int")


def _table(spark, path, **kw):
    return KeyedTable(spark, path, "k", spark.createDataFrame([], SCHEMA).schema, **kw)


def _content(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_leaves_the_content_unchanged(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = _table(spark, path)
    table.write_batch(_events(spark, [("a", "1", 1, 0), ("a", "2", 2, 0)]), "run", 0)
    table.write_batch(_events(spark, [("b", "x", 3, 0)]), "run", 1)
    first = _content(table.read())
    table.write_batch(_events(spark, [("b", "x", 3, 0)]), "run", 1)
    assert _content(table.read()) == first == [("a", "2"), ("b", "x")]


def test_compaction_writes_elsewhere_and_keeps_the_content(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = _table(spark, f"{root}/t")
    for i, rows in enumerate([[("a", "1", 1, 0)], [("a", "2", 5, 0), ("b", "y", 2, 1)], [("b", "old", 1, 1)]]):
        table.write_batch(_events(spark, rows), "run", i)
    before = _content(table.read())
    compacted = table.compact_to(f"{root}/t2")
    assert _content(compacted.read()) == before == _content(table.read())
    with pytest.raises(ValueError):
        table.compact_to(f"{root}/t")


def test_a_load_is_invisible_until_published(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert visible_version(spark, root) is None
    spark.createDataFrame([("a",)], "k string").write.parquet(f"{root}/v1/users")
    publish_version(spark, root, 1, f"{root}/v1")
    spark.createDataFrame([("a",), ("b",)], "k string").write.parquet(f"{root}/v2/users")
    assert visible_version(spark, root)[0] == 1
    assert read_visible(spark, root, "users").count() == 1
    publish_version(spark, root, 2, f"{root}/v2")
    assert read_visible(spark, root, "users").count() == 2


def test_tables_are_created_once_and_existing_data_is_kept(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = {"staging": "staging_t1", "serving": "serving_t1"}
    spark.sql(f"CREATE DATABASE staging_t1 LOCATION '{root}/staging_t1.db'")
    spark.createDataFrame([("u-1", "a@x")], "user_id string, email string").write.option(
        "path", f"{root}/staging_t1.db/users"
    ).saveAsTable("staging_t1.users")
    ensure_tables(spark, root, names)
    ensure_tables(spark, root, names)
    assert spark.table("staging_t1.users").count() == 1
    listing = column_listing(spark, names)
    serving_purchases = {
        r["column_name"]: (r["position"], r["data_type"], r["nullable"])
        for r in listing.filter("layer = 'serving' AND table_name = 'purchases'").collect()
    }
    assert serving_purchases["purchase_id"] == (1, "string", False)
    assert serving_purchases["unit_price"] == (4, "double", True)
    staging = {
        (r["table_name"], r["column_name"]): r["data_type"]
        for r in listing.filter("layer = 'staging'").collect()
    }
    assert staging[("purchases", "total")] == "decimal(10,2)"
    assert staging[("purchases", "timestamp")] == "timestamp"
    assert staging[("locations", "street_number")] == "int"
    assert listing.filter("layer = 'serving'").count() == sum(len(e.columns) for e in ENTITIES.values())


def test_store_export_upserts_whole_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USERS.serving_schema().fields)
    first = spark.createDataFrame([("u-1",) + ("x",) * 6 + (1, "d", 2, "p", "c", "NZ")], cols)
    export_keyed(first, USERS, root)
    # A later export of the same key with a NULL replaces the whole row.
    second = first.withColumn("email", F.lit(None).cast("string"))
    table = export_keyed(second, USERS, root)
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0]["email"] is None


def test_serving_views_read_like_the_tables(spark):
    from rowtide.sources.catalog import register_serving_views

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    latest = _table(spark, f"{root}/latest")
    first = _table(spark, f"{root}/first", keep="first")
    for t in (latest, first):
        t.write_batch(_events(spark, [("a", "1", 1, 0), ("b", "x", 2, 0)]), "run", 0)
        t.write_batch(_events(spark, [("a", "2", 5, 0)]), "run", 1)
    register_serving_views(spark, "views_t1", {"latest": latest, "first": first})
    assert _content(spark.table("views_t1.latest")) == _content(latest.read()) == [("a", "2"), ("b", "x")]
    assert _content(spark.table("views_t1.first")) == _content(first.read()) == [("a", "1"), ("b", "x")]
    # An existing view keeps its table until it is repointed.
    assert register_serving_views(spark, "views_t1", {"latest": first}) == []
    assert _content(spark.table("views_t1.latest")) == [("a", "2"), ("b", "x")]
    register_serving_views(spark, "views_t1", {"latest": first}, repoint=True)
    assert _content(spark.table("views_t1.latest")) == [("a", "1"), ("b", "x")]


def test_a_second_load_on_one_work_folder_publishes_the_next_version(spark):
    small, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.staging_atomic_visibility(spark, small, work=work).collect()
    again = ingest.staging_atomic_visibility(spark, small, work=work).collect()
    assert {r["version"] for r in first} == {1} and {r["version"] for r in again} == {2}
    assert sorted((r["table_name"], r["rows"]) for r in first) == sorted((r["table_name"], r["rows"]) for r in again)
