"""Staging tables kept as a base and a log of loads."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES
from rowtide.plans import ingest
from rowtide.plans.common import load, staged
from rowtide.sources.staging_tables import load_bundles
from tests.compare import spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _tables(log):
    return {name: spark_rows(log.read(name)) for name in ENTITIES}


def test_loads_add_only_their_rows_and_read_like_rewritten_tables(spark):
    root, bundles = _folder(), load(spark, SMALL, "bundles")
    log = ingest.staging_log(spark, SMALL, f"{root}/log")
    before = _tables(log)
    assert before == {e.name: spark_rows(staged(spark, SMALL, e, 2)) for e in ENTITIES.values()}
    parts = [bundles.filter("seq <= 10"), bundles.filter("seq > 10")]
    for part in parts:
        log.load(part, log.next_load())
    whole = load_bundles(spark, bundles, log.base, f"{root}/whole")
    after = _tables(log)
    assert after == {name: spark_rows(spark.read.parquet(path)) for name, path in whole.items()} != before
    assert log.loaded().filter("load = 2").count() == parts[1].count()
    # The same bundles again, and a second attempt at a load, change nothing.
    log.load(bundles, log.next_load())
    log.load(bundles, log.last_load())
    assert _tables(log) == after
    assert log.loaded().count() == 2 * bundles.count()


def test_compacted_staging_reads_the_same_and_takes_further_loads(spark):
    root, bundles = _folder(), load(spark, SMALL, "bundles")
    log = ingest.staging_log(spark, SMALL, f"{root}/log")
    log.load(bundles.filter("seq <= 10"), 1)
    compacted = log.compact_to(f"{root}/compacted")
    assert _tables(compacted) == _tables(log)
    for either in (log, compacted):
        either.load(bundles.filter("seq > 10"), either.next_load())
    assert _tables(compacted) == _tables(log)
    with pytest.raises(ValueError):
        log.compact_to(f"{root}/log")


def _with_fault(bundles, column):
    """Bundles whose profile is too long in one column, made up for the test."""
    return bundles.withColumn("user", F.col("user").withField(column, F.repeat(F.lit("x"), 300)))


def _bought(bundles, purchase_id, total, seq, buyer=None):
    purchase = F.col("purchase").withField("purchase_id", F.lit(purchase_id)).withField("total", F.lit(total))
    if buyer is not None:
        purchase = purchase.withField("user_id", F.lit(buyer))
    return bundles.withColumn("purchase", purchase).withColumn("seq", F.lit(seq).cast("long"))


def test_purchases_of_known_buyers_are_recovered_once(spark):
    root = _folder()
    log = ingest.staging_log(spark, SMALL, root)
    known = staged(spark, SMALL, ENTITIES["users"], 2).join(staged(spark, SMALL, ENTITIES["logins"], 2), "user_id", "left_semi").join(
        staged(spark, SMALL, ENTITIES["locations"], 2), "user_id", "left_semi"
    ).first()["user_id"]
    accepted = {r["seq"] for r in ingest.ingest.bundle_checks(load(spark, SMALL, "bundles")).filter("size(reasons) = 0").collect()}
    sound = load(spark, SMALL, "bundles").filter(F.col("seq") == min(accepted))
    landed = [
        _with_fault(_bought(sound, "new", "5.00", 1, known), "email"),
        _with_fault(_bought(sound, "new", None, 2, known), "email"),
        _with_fault(_bought(sound, "unknown buyer", "5.00", 3, "nobody"), "email"),
        _with_fault(_bought(sound, "wrong total", "much", 4, known), "email"),
        _bought(sound, "present", "1.00", 5, known),
        _with_fault(_bought(sound, "present", "9.00", 6, known), "email"),
    ]
    bundles = landed[0]
    for more in landed[1:]:
        bundles = bundles.unionByName(more)
    log.load(bundles, 1)
    before = _tables(log)
    added = log.recover_purchases(2).collect()
    assert [(r["seq"], r["purchase_id"], r["user_id"], r["total"]) for r in added] == [(1, "new", known, None)]
    after = _tables(log)
    assert {name for name in ENTITIES if after[name] != before[name]} == {"purchases"}
    assert len(after["purchases"]) == len(before["purchases"]) + 1
    marks = {r["seq"]: r["recovered_by"] for r in log.quarantine().collect()}
    assert marks == {1: 2, 2: 2, 3: None, 4: None, 6: None}
    assert log.recover_purchases(3).collect() == []
    assert _tables(log) == after
