"""Serving tables: the latest row per key of each entity, and what is built on them.

``replicate_*`` jobs run the replication itself: the topic is read as a stream
from its earliest offset, decoded with the declared schema and written by a
keyed ``foreachBatch`` sink into a serving table below the shared checkpoint
folder, with one checkpoint per table.  ``serving_rows`` computes the same
content as one batch query; dashboards and audits use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.entities import ENTITIES, LOCATIONS, LOGINS, PURCHASES, USERS, EntitySpec
from rowtide.operators import dashboards, envelope
from rowtide.operators.keyed import latest_applying_deletes, latest_by_key
from rowtide.plans import duck
from rowtide.plans.common import DATABASE, PREFIX, entity_messages, messages_path, staged, topic_of, work_dir
from rowtide.session import configure
from rowtide.sources.catalog import register_serving_views
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.messages import topic_filter, topic_stream
from rowtide.streaming.replicate import await_all, serving_events, serving_table, start_replication


def serving_rows(
    spark: SparkSession, tables_dir: str, entity: EntitySpec, apply_deletes: bool = False
) -> DataFrame:
    """The serving content of ``entity`` computed as one batch query."""
    m = entity_messages(spark, tables_dir, entity)
    if apply_deletes:
        events = envelope.change_events(m, entity).select("partition", "offset", "deleted", *entity.columns)
        return latest_applying_deletes(events, entity.key).select(*entity.columns)
    rows = envelope.after_images(m, entity)
    return latest_by_key(rows, entity.key).select(*entity.columns)


def replicate_to(
    spark: SparkSession,
    source: str | DataFrame,
    entity: EntitySpec,
    root: str,
    apply_deletes: bool = False,
    max_files_per_trigger: int | None = None,
    topic: str | None = None,
) -> KeyedTable:
    """Run one bounded, restartable replication of ``entity`` into ``root``.

    ``source`` is the path of a landed message log or a stream of messages, such
    as :func:`~rowtide.sources.messages.kafka_topic_stream` gives.  ``topic``
    names the entity's topic in it, if it is not the built-in one.
    The serving table lives at ``root/serving/<table>`` and its checkpoint at
    ``root/checkpoints/<table>``; running again with the same ``root`` resumes
    after the last committed batch.
    """
    configure(spark)
    table, query = _start(spark, source, entity, root, topic or topic_of(entity), apply_deletes, max_files_per_trigger)
    await_all([query])
    return table


def _start(
    spark: SparkSession,
    source: str | DataFrame,
    entity: EntitySpec,
    root: str,
    topic: str,
    apply_deletes: bool = False,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> tuple[KeyedTable, StreamingQuery]:
    table = serving_table(spark, f"{root}/serving/{entity.name}", entity, apply_deletes)
    if isinstance(source, str):
        stream = topic_stream(spark, source, topic, max_files_per_trigger)
    else:
        stream = topic_filter(source, topic)
    query = start_replication(
        serving_events(stream, entity, apply_deletes),
        table,
        f"{root}/checkpoints/{entity.name}",
        available_now=every is None,
        processing_time=every,
    )
    return table, query


def start_all(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    prefix: str = PREFIX,
    database: str = DATABASE,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[dict[str, KeyedTable], list[StreamingQuery]]:
    """Start the replication of all four entities; returns the tables by name and the queries.

    Topics are named ``<prefix>.<database>.<table>``.  Without ``every`` the
    queries drain what is there and stop.  With it, such as ``"10 seconds"``,
    they keep running at that interval until the caller stops them.
    """
    configure(spark)
    tables, queries = {}, []
    try:
        for e in ENTITIES.values():
            table, query = _start(
                spark, source, e, root, e.topic(prefix, database), max_files_per_trigger=max_files_per_trigger, every=every
            )
            tables[e.name] = table
            queries.append(query)
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return tables, queries


def _replicate(spark, tables_dir, entity, apply_deletes=False, work=None) -> DataFrame:
    root = work_dir(spark, f"replicate-{entity.name}", work)
    return replicate_to(spark, messages_path(tables_dir), entity, root, apply_deletes).read()


def replicate_users(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Serving table of users: the latest after-image per user_id."""
    return _replicate(spark, tables_dir, USERS, work=work)


def replicate_logins(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Serving table of logins: the latest after-image per user_id."""
    return _replicate(spark, tables_dir, LOGINS, work=work)


def replicate_locations(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Serving table of locations: the latest after-image per user_id."""
    return _replicate(spark, tables_dir, LOCATIONS, work=work)


def replicate_purchases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Serving table of purchases: the latest typed after-image per purchase_id."""
    return _replicate(spark, tables_dir, PURCHASES, work=work)


def replicate_purchases_apply_deletes(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Serving table of purchases in which a delete removes the row until re-created."""
    return _replicate(spark, tables_dir, PURCHASES, apply_deletes=True, work=work)


def replicate_all_entities(
    spark: SparkSession, tables_dir: str, work: str | None = None, namespace: str = "serving_views"
) -> DataFrame:
    """Run the four replication streams at once; report each serving table's size.

    Four independent queries, one checkpoint each; the job ends when every
    query has drained its input, or when any of them fails.  The serving
    namespace and its four tables are then readable by name in the catalog.
    """
    tables, queries = start_all(spark, messages_path(tables_dir), work_dir(spark, "replicate-all", work))
    await_all(queries)
    register_serving_views(spark, namespace, tables)
    counts = None
    for name, table in tables.items():
        part = table.read().select(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("served_rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def serving_compaction(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Replicate purchases, then compact the table's batch folders into a new location."""
    root = work_dir(spark, "serving-compaction", work)
    table = replicate_to(spark, messages_path(tables_dir), PURCHASES, root)
    compacted = table.compact_to(f"{root}/serving-compacted/{PURCHASES.name}")
    return compacted.read()


def serving_purchases_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-03-16 00:00:00"
) -> DataFrame:
    """The purchases serving table as it stood at log time ``as_of`` (UTC).

    Only messages appended to the log before ``as_of`` count; the rest is the
    serving rule (latest after-image per key by offset).  The cut is a filter
    on the log's append time, so it reaches the Parquet scan.
    """
    m = entity_messages(spark, tables_dir, PURCHASES).filter(F.col("timestamp") < F.lit(as_of).cast("timestamp"))
    return latest_by_key(envelope.after_images(m, PURCHASES), PURCHASES.key).select(*PURCHASES.columns)


# Dashboards and audits over the serving content ------------------------------


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units and revenue per product name (NULL is a group)."""
    return dashboards.revenue_by_product(serving_rows(spark, tables_dir, PURCHASES))


def users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served users per country (NULL is a group)."""
    return dashboards.users_by_country(serving_rows(spark, tables_dir, LOCATIONS))


def top_buyers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` users by served spend, NULL spend last, ties by user_id."""
    return dashboards.top_buyers(serving_rows(spark, tables_dir, PURCHASES), top)


def order_value_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of served totals per product."""
    return dashboards.value_quantiles(serving_rows(spark, tables_dir, PURCHASES), accuracy)


def purchase_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served purchases whose total is not unit price times quantity (reported, never fixed)."""
    return dashboards.total_mismatch(serving_rows(spark, tables_dir, PURCHASES))


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served purchases whose buyer has no served user row."""
    return dashboards.orphans(serving_rows(spark, tables_dir, PURCHASES), serving_rows(spark, tables_dir, USERS))


def user_profile_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per served user with login and location fields."""
    return dashboards.profile_view(
        serving_rows(spark, tables_dir, USERS),
        serving_rows(spark, tables_dir, LOGINS),
        serving_rows(spark, tables_dir, LOCATIONS),
    )


def serving_staging_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare served users with staged users at version 2, column by column."""
    return dashboards.reconcile(serving_rows(spark, tables_dir, USERS), staged(spark, tables_dir, USERS, 2))


# What some of these jobs return, stated in DuckDB SQL over the landed tables.
LATEST_USERS_SQL = duck.latest(USERS)
LATEST_LOGINS_SQL = duck.latest(LOGINS)
LATEST_LOCATIONS_SQL = duck.latest(LOCATIONS)
LATEST_PURCHASES_SQL = duck.latest(PURCHASES)
LATEST_PURCHASES_APPLYING_DELETES_SQL = f"""
WITH {duck.messages_cte(PURCHASES)},
e AS (
  SELECT partition, "offset", FALSE AS deleted,
         {", ".join(duck.after_column(PURCHASES, c) for c in PURCHASES.columns)}
  FROM m WHERE json_extract_string(v, '$.payload.after.purchase_id') IS NOT NULL
  UNION ALL
  SELECT partition, "offset", TRUE AS deleted,
         json_extract_string(v, '$.payload.before.purchase_id') AS purchase_id,
         NULL, NULL, NULL, NULL, NULL, NULL
  FROM m
  WHERE json_extract_string(v, '$.payload.op') = 'd'
    AND json_extract_string(v, '$.payload.after.purchase_id') IS NULL
    AND json_extract_string(v, '$.payload.before.purchase_id') IS NOT NULL),
l AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY "offset" DESC, partition DESC) = 1)
SELECT {duck.quoted(PURCHASES.columns)} FROM l WHERE NOT deleted
"""
REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS purchases, sum(quantity) AS units, CAST(sum(CAST(total AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM ({LATEST_PURCHASES_SQL}) p GROUP BY product
"""
USERS_BY_COUNTRY_SQL = f"SELECT country, count(*) AS users FROM ({LATEST_LOCATIONS_SQL}) l GROUP BY country"
TOP_BUYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, user_id) AS INTEGER) AS rank, user_id, purchases, spend
FROM (SELECT user_id, count(*) AS purchases, CAST(sum(CAST(total AS DECIMAL(20,2))) AS DOUBLE) AS spend
      FROM ({LATEST_PURCHASES_SQL}) p WHERE user_id IS NOT NULL GROUP BY user_id) s
ORDER BY rank LIMIT 10
"""
PURCHASE_TOTAL_MISMATCH_SQL = f"""
SELECT purchase_id, unit_price, quantity, total, unit_price * quantity AS expected_total,
       total - unit_price * quantity AS difference
FROM ({LATEST_PURCHASES_SQL}) p
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL
  AND abs(total - unit_price * quantity) >= 0.005
"""
ORPHAN_PURCHASES_SQL = f"""
SELECT p.purchase_id, p.user_id FROM ({LATEST_PURCHASES_SQL}) p
WHERE p.user_id IS NULL OR p.user_id NOT IN (SELECT user_id FROM ({LATEST_USERS_SQL}) u)
"""
USER_PROFILE_VIEW_SQL = f"""
SELECT u.user_id, u.first_name, u.last_name, u.email, u.nat, g.username, l.city, l.country, l.postcode
FROM ({LATEST_USERS_SQL}) u
LEFT JOIN ({LATEST_LOGINS_SQL}) g ON g.user_id = u.user_id
LEFT JOIN ({LATEST_LOCATIONS_SQL}) l ON l.user_id = u.user_id
"""
SERVED_ROWS_PER_ENTITY_SQL = " UNION ALL ".join(
    f"(SELECT '{e.name}' AS entity, count(*) AS served_rows FROM ({duck.latest(e)}) t)" for e in ENTITIES.values()
)
RECONCILE_USERS_SQL = f"""
WITH s AS ({LATEST_USERS_SQL}),
t AS (SELECT DISTINCT * EXCLUDE (version) FROM staged_users WHERE version = 2),
j AS (SELECT coalesce(s.user_id, t.user_id) AS user_id, s.user_id IS NOT NULL AS in_s, t.user_id IS NOT NULL AS in_t,
             list_sort(list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in sorted(USERS.columns[1:]))}],
                                   lambda x: x IS NOT NULL)) AS diffs
      FROM s FULL OUTER JOIN t ON s.user_id = t.user_id)
SELECT user_id,
       CASE WHEN NOT in_t THEN 'only_serving' WHEN NOT in_s THEN 'only_staging'
            WHEN len(diffs) > 0 THEN 'mismatch' ELSE 'match' END AS status,
       CASE WHEN in_s AND in_t AND len(diffs) > 0 THEN diffs END AS diff_columns
FROM j
"""
PURCHASES_AS_OF_SQL = f"""
SELECT {duck.quoted(PURCHASES.columns)} FROM ({duck.after_images(PURCHASES, "log_time < TIMESTAMP '2026-03-16 00:00:00'")}) a
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY "offset" DESC, partition DESC) = 1
"""
