"""Jobs against independent DuckDB statements of what they return, at sf0.01."""

import pytest

from rowtide.plans import capture, erasure, feeds, ingest, live, serving, streams, upkeep
from tests.compare import duck_connection, duck_rows, spark_rows
from tests.conftest import data_dir

TABLES = [
    "change_messages",
    "staged_users",
    "staged_logins",
    "staged_locations",
    "staged_purchases",
    "bundles",
    "api_responses",
    "purchase_requests",
    "product_catalog",
]

CASES = {
    "cdc_users": (feeds.cdc_users, feeds.CDC_USERS_SQL),
    "cdc_logins": (feeds.cdc_logins, feeds.CDC_LOGINS_SQL),
    "cdc_locations": (feeds.cdc_locations, feeds.CDC_LOCATIONS_SQL),
    "cdc_purchases": (feeds.cdc_purchases, feeds.CDC_PURCHASES_SQL),
    "required_filter_users": (feeds.required_filter_users, feeds.REQUIRED_FILTER_USERS_SQL),
    "dedup_first_users": (feeds.dedup_first_users, feeds.DEDUP_FIRST_USERS_SQL),
    "clean_logins": (feeds.clean_logins, feeds.CLEAN_LOGINS_SQL),
    "clean_locations": (feeds.clean_locations, feeds.CLEAN_LOCATIONS_SQL),
    "clean_purchases": (feeds.clean_purchases, feeds.CLEAN_PURCHASES_SQL),
    "decode_wrapped_purchases": (feeds.decode_wrapped_purchases, feeds.DECODE_WRAPPED_PURCHASES_SQL),
    "feed_op_counts": (feeds.feed_op_counts, feeds.FEED_OP_COUNTS_SQL),
    "replayed_messages": (feeds.replayed_messages, feeds.REPLAYED_MESSAGES_SQL),
    "replicate_users": (serving.replicate_users, serving.LATEST_USERS_SQL),
    "replicate_logins": (serving.replicate_logins, serving.LATEST_LOGINS_SQL),
    "replicate_locations": (serving.replicate_locations, serving.LATEST_LOCATIONS_SQL),
    "replicate_purchases": (serving.replicate_purchases, serving.LATEST_PURCHASES_SQL),
    "replicate_purchases_apply_deletes": (
        serving.replicate_purchases_apply_deletes,
        serving.LATEST_PURCHASES_APPLYING_DELETES_SQL,
    ),
    "serving_compaction": (serving.serving_compaction, serving.LATEST_PURCHASES_SQL),
    "serving_purchases_as_of": (serving.serving_purchases_as_of, serving.PURCHASES_AS_OF_SQL),
    "revenue_by_product": (serving.revenue_by_product, serving.REVENUE_BY_PRODUCT_SQL),
    "users_by_country": (serving.users_by_country, serving.USERS_BY_COUNTRY_SQL),
    "top_buyers": (serving.top_buyers, serving.TOP_BUYERS_SQL),
    "purchase_total_mismatch": (serving.purchase_total_mismatch, serving.PURCHASE_TOTAL_MISMATCH_SQL),
    "orphan_purchases": (serving.orphan_purchases, serving.ORPHAN_PURCHASES_SQL),
    "user_profile_view": (serving.user_profile_view, serving.USER_PROFILE_VIEW_SQL),
    "purchase_pricing": (ingest.purchase_pricing, ingest.PURCHASE_PRICING_SQL),
    "profile_scan_rejects": (ingest.profile_scan_rejects, ingest.PROFILE_SCAN_REJECTS_SQL),
    "normalize_users": (ingest.normalize_users, ingest.NORMALIZE_USERS_SQL),
    "normalize_logins": (ingest.normalize_logins, ingest.NORMALIZE_LOGINS_SQL),
    "normalize_locations": (ingest.normalize_locations, ingest.NORMALIZE_LOCATIONS_SQL),
    "staging_conform_users": (ingest.staging_conform_users, ingest.CONFORMED_USERS_SQL),
    "staging_conform_logins": (ingest.staging_conform_logins, ingest.CONFORMED_LOGINS_SQL),
    "staging_conform_locations": (ingest.staging_conform_locations, ingest.CONFORMED_LOCATIONS_SQL),
    "staging_conform_purchases": (ingest.staging_conform_purchases, ingest.CONFORMED_PURCHASES_SQL),
    "staging_load_rejects": (ingest.staging_load_rejects, ingest.BUNDLE_REJECTS_SQL),
    "upsert_users": (ingest.upsert_users, ingest.UPSERTED_USERS_SQL),
    "upsert_logins": (ingest.upsert_logins, ingest.UPSERTED_LOGINS_SQL),
    "upsert_locations": (ingest.upsert_locations, ingest.UPSERTED_LOCATIONS_SQL),
    "upsert_purchases": (ingest.upsert_purchases, ingest.UPSERTED_PURCHASES_SQL),
    "staging_load": (ingest.staging_load, ingest.LOADED_USERS_SQL),
    "staging_load_report": (ingest.staging_load_report, ingest.STAGING_LOAD_REPORT_SQL),
    "quarantine_recover_purchases": (ingest.quarantine_recover_purchases, ingest.RECOVERED_PURCHASES_SQL),
    "profile_purchase_bundle": (ingest.profile_purchase_bundle, ingest.LATEST_PROFILE_BUNDLES_SQL),
    "normalize_purchases": (ingest.normalize_purchases, ingest.NORMALIZE_PURCHASES_SQL),
    "cdc_diff_users": (capture.cdc_diff_users, capture.VERSION_DIFF_USERS_SQL),
    "cdc_diff_purchases": (capture.cdc_diff_purchases, capture.VERSION_DIFF_PURCHASES_SQL),
    "cdc_snapshot_purchases": (capture.cdc_snapshot_purchases, capture.SNAPSHOT_PURCHASES_SQL),
    "late_changes": (feeds.late_changes, feeds.LATE_CHANGES_SQL),
    "purchase_wire_values": (feeds.purchase_wire_values, feeds.PURCHASE_WIRE_VALUES_SQL),
    "decode_bare_users": (feeds.decode_bare_users, feeds.DECODE_BARE_USERS_SQL),
    "topic_messages": (streams.topic_messages, streams.PURCHASES_TOPIC_SQL),
    "feed_gaps": (feeds.feed_gaps, feeds.FEED_GAPS_SQL),
    "feed_changes_per_day": (feeds.feed_changes_per_day, feeds.FEED_CHANGES_PER_DAY_SQL),
    "key_churn_top": (feeds.key_churn_top, feeds.KEY_CHURN_TOP_SQL),
    "new_users_per_day": (feeds.new_users_per_day, feeds.NEW_USERS_PER_DAY_SQL),
    "decode_quarantine": (feeds.decode_quarantine, feeds.DECODE_QUARANTINE_SQL),
    "user_change_history": (feeds.user_change_history, feeds.USER_CHANGE_HISTORY_SQL),
    "replicate_all_entities": (serving.replicate_all_entities, serving.SERVED_ROWS_PER_ENTITY_SQL),
    "serving_staging_reconcile": (serving.serving_staging_reconcile, serving.RECONCILE_USERS_SQL),
    "end_to_end_users": (capture.end_to_end_users, capture.END_TO_END_USERS_SQL),
    "end_to_end_purchases": (capture.end_to_end_purchases, capture.END_TO_END_PURCHASES_SQL),
    "stream_dedup_purchases": (streams.stream_dedup_purchases, streams.FIRST_VALID_PURCHASES_SQL),
    "replicate_users_cleaned": (streams.replicate_users_cleaned, streams.FIRST_VALID_USERS_SQL),
    "replicate_into_store": (live.replicate_into_store, serving.LATEST_PURCHASES_SQL),
    "live_revenue_by_country": (live.live_revenue_by_country, live.REVENUE_BY_COUNTRY_SQL),
    "replicate_undeclared_topics": (live.replicate_undeclared_topics, live.LATEST_FIELDS_SQL),
    "purchases_with_location_then": (upkeep.purchases_with_location_then, upkeep.LOCATION_THEN_SQL),
    "sales_cube": (upkeep.sales_cube, upkeep.SALES_CUBE_SQL),
    "feed_log_compaction": (upkeep.feed_log_compaction, upkeep.COMPACTED_POSITIONS_SQL),
    "forget_deleted_users": (erasure.forget_deleted_users, erasure.ERASED_POSITIONS_SQL),
    "feed_schema_drift": (upkeep.feed_schema_drift, upkeep.SCHEMA_DRIFT_SQL),
    "serving_repair": (upkeep.serving_repair, upkeep.SERVING_REPAIRS_SQL),
    "staging_version_history": (upkeep.staging_version_history, upkeep.VERSION_HISTORY_SQL),
    "revenue_per_hour_stream": (streams.revenue_per_hour_stream, streams.REVENUE_PER_HOUR_SQL),
}


@pytest.fixture(scope="module")
def duck():
    return duck_connection(data_dir("sf0.01"), TABLES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_statement(spark, duck, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, data_dir("sf0.01")))
    want = duck_rows(duck, sql)
    assert len(got) == len(want)
    assert got == want
