"""Physical plan checks: the shapes the jobs rely on at scale."""

import pytest

from rowtide.entities import ENTITIES, PURCHASES
from rowtide.operators import envelope
from rowtide.operators.keyed import latest_by_key
from rowtide.plans import capture, feeds, ingest, serving
from rowtide.plans.common import messages, topic_of
from tests.conftest import data_dir

D = data_dir("sf0.01")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_parses_once_without_a_shuffle(spark):
    plan = _plan(feeds.cdc_purchases(spark, D))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_topic_filter_reaches_the_scan(spark):
    df = feeds.cdc_purchases(spark, D)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,src01.profile_store.purchases)" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in _formatted(df)


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_catalog_join_is_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(ingest.purchase_pricing(spark, D))


def test_latest_row_aggregates_before_the_shuffle(spark):
    rows = envelope.after_images(spark.read.parquet(f"{D}/change_messages.parquet"), PURCHASES)
    plan = _plan(latest_by_key(rows, "purchase_id"))
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange")


def test_top_k_keeps_only_top_rows_before_the_shuffle(spark):
    plan = _plan(feeds.key_churn_top(spark, D))
    assert "WindowGroupLimit" in plan


def test_feed_audits_scan_the_log_once(spark):
    plan = _plan(feeds.feed_changes(spark, D))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        feeds.cdc_users,
        feeds.late_changes,
        feeds.user_change_history,
        serving.revenue_by_product,
        serving.user_profile_view,
        ingest.profile_scan,
        ingest.staging_load_rejects,
        ingest.upsert_users,
        capture.capture_version_diff,
    ],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, D))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_quarantine_reads_the_log_once(spark):
    log = messages(spark, D)
    plan = _plan(envelope.quarantine(log, {topic_of(e): e.key for e in ENTITIES.values()}))
    assert plan.split("Initial Plan")[0].count("FileScan") == 1


def test_replayed_copies_are_compared_without_shuffling_their_content(spark):
    shuffled = [line for line in _plan(feeds.replayed_messages(spark, D)).splitlines() if "partial_" in line]
    assert shuffled and not any("value#" in line for line in shuffled)
