"""Ingest jobs: landed replies and requests to bundles, bundles to staging tables.

Staging tables are a base and a log of loads: a load adds its own rows in a new
folder and shows them to readers once complete, so a failed load changes nothing
and a rerun repeats the same work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, LOCATIONS, LOGINS, PURCHASES, USERS, EntitySpec
from rowtide.operators import ingest
from rowtide.operators.upsert import partial_upsert
from rowtide.plans import duck
from rowtide.plans.common import load, staged, work_dir
from rowtide.session import configure
from rowtide.sources.staging_log import StagingLog


# Profile replies ---------------------------------------------------------------


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_replies(load(spark, tables_dir, "api_responses"))


def profile_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first profile of every usable landed reply, as a flat row."""
    return ingest.flat_profiles(_scanned(spark, tables_dir))


def profile_scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed replies that yield no profile, with the reason."""
    return ingest.reply_rejects(_scanned(spark, tables_dir))


def purchase_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase request priced from the product catalog."""
    return ingest.price_requests(
        load(spark, tables_dir, "purchase_requests"), load(spark, tables_dir, "product_catalog")
    )


def _bundled(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = purchase_pricing(spark, tables_dir)
    profiles = ingest.latest_profiles(_scanned(spark, tables_dir))
    return ingest.pair_with_profiles(priced, profiles)


def profile_purchase_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced purchase paired with its user's latest profile."""
    return _bundled(spark, tables_dir).select("purchase_id", "user_id", "profile_seq")


def bundles_from_responses(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Priced bundles of one profile and one purchase, written with nested structs.

    Writes ``bundles`` (``seq, user, purchase`` structs, as landed bundles
    are) and the rejected replies with their reasons below the work folder,
    and returns the flat bundle columns.
    """
    configure(spark)
    root = work_dir(spark, "bundles", work)
    scanned = _scanned(spark, tables_dir)
    ingest.reply_rejects(scanned).write.mode("overwrite").parquet(f"{root}/reply_rejects")
    bundled = ingest.pair_with_profiles(
        purchase_pricing(spark, tables_dir), ingest.latest_profiles(scanned)
    )
    purchase = F.struct(
        "purchase_id",
        "user_id",
        "product",
        F.col("unit_price").cast("string").alias("unit_price"),
        "quantity",
        F.col("total").cast("string").alias("total"),
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
    )
    bundled.select(
        "purchase_id", "user_id", "profile_seq", "product", "unit_price", "quantity", "total", "timestamp",
        F.col("profile").alias("user"), purchase.alias("purchase"),
    ).write.mode("overwrite").parquet(f"{root}/bundles")
    return spark.read.parquet(f"{root}/bundles").select(
        "purchase_id", "user_id", "profile_seq", "product", "unit_price", "quantity", "total", "timestamp"
    )


# Bundles into staging ------------------------------------------------------------


def _normalized(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    return ingest.normalize(load(spark, tables_dir, "bundles"), entity)


def normalize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users columns of every landed bundle, as landed."""
    return _normalized(spark, tables_dir, USERS)


def normalize_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logins columns of every landed bundle, as landed."""
    return _normalized(spark, tables_dir, LOGINS)


def normalize_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The locations columns of every landed bundle, as landed."""
    return _normalized(spark, tables_dir, LOCATIONS)


def normalize_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase of every landed bundle, money and time still text."""
    return _normalized(spark, tables_dir, PURCHASES)


def _conformed(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    return ingest.conform(_normalized(spark, tables_dir, entity), entity)


def staging_conform_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users rows meeting the staging key and width rules."""
    return _conformed(spark, tables_dir, USERS)


def staging_conform_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins rows meeting the staging key and width rules."""
    return _conformed(spark, tables_dir, LOGINS)


def staging_conform_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations rows meeting the staging rules, street number made an integer."""
    return _conformed(spark, tables_dir, LOCATIONS)


def staging_conform_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases rows meeting the staging rules, money in cents and time in seconds."""
    return _conformed(spark, tables_dir, PURCHASES)


def staging_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundles the staging load refuses, with every rule each one breaks."""
    return ingest.bundle_rejects(ingest.bundle_checks(load(spark, tables_dir, "bundles")))


def _upsert(spark, tables_dir, entity: EntitySpec) -> DataFrame:
    current = staged(spark, tables_dir, entity, 2).dropDuplicates([entity.key])
    incoming = _conformed(spark, tables_dir, entity)
    return partial_upsert(current, incoming, entity.key, entity.update_column, ("seq",))


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed users upserted into staged users (version 2), changing only email."""
    return _upsert(spark, tables_dir, USERS)


def upsert_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed logins upserted into staged logins (version 2), changing only username."""
    return _upsert(spark, tables_dir, LOGINS)


def upsert_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed locations upserted into staged locations (version 2), changing only city."""
    return _upsert(spark, tables_dir, LOCATIONS)


def upsert_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed purchases upserted into staged purchases (version 2), changing only total."""
    return _upsert(spark, tables_dir, PURCHASES)


def staging_log(spark: SparkSession, tables_dir: str, root: str) -> StagingLog:
    """The staging tables below ``root``, based on version 2 of the staged ones."""
    return StagingLog(spark, root, {e.name: staged(spark, tables_dir, e, 2).dropDuplicates([e.key]) for e in ENTITIES.values()})


def staging_load(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load all landed bundles into staging (version 2 as the current tables).

    Adds them to all four tables, or to the quarantine; returns the users table.
    """
    log = staging_log(spark, tables_dir, work_dir(spark, "staging-load", work))
    log.load(load(spark, tables_dir, "bundles"), log.next_load())
    return log.read(USERS.name)


def staging_atomic_visibility(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load bundles into staging and show them to readers in one step.

    All rows of the load are written first; a single pointer then makes them
    visible in all four tables.  A run on a used work folder publishes the next
    version.  Returns, per table, the version readers see and its row count.
    """
    log = staging_log(spark, tables_dir, work_dir(spark, "staging-versions", work))
    log.load(load(spark, tables_dir, "bundles"), log.next_load())
    version = F.lit(log.last_load()).cast("bigint").alias("version")
    counts = [log.read(name).select(F.lit(name).alias("table_name"), version, F.count(F.lit(1)).alias("rows")) for name in ENTITIES]
    return reduce(DataFrame.unionByName, counts)


def quarantine_recover_purchases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load all landed bundles, then add the purchases of refused ones whose buyer is known.

    A run on a used work folder only looks for further purchases to recover.
    """
    log = staging_log(spark, tables_dir, work_dir(spark, "staging-recovery", work))
    if log.last_load() is None:
        log.load(load(spark, tables_dir, "bundles"), log.next_load())
    return log.recover_purchases(log.next_load())


def staging_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load of the landed bundles does to each staging table (version 2 current).

    Per table: accepted rows, keys the load inserts, keys already present
    whose update column it sets, and the bundles refused whole.  Computed
    from the bundle checks and a key lookup, without writing the load.
    """
    checked = ingest.bundle_checks(load(spark, tables_dir, "bundles"))
    accepted = F.size("reasons") == 0
    # Each bundle touches one key of every table.  Its keys and those already in
    # the tables meet in one aggregation, with a row of zeros for each table.
    touched = F.array(
        *[F.struct(F.lit(e.name).alias("table_name"), F.col(f"{e.name}.{e.key}").alias("k")) for e in ENTITIES.values()]
    )
    keys = checked.select(
        F.inline(touched), accepted.cast("long").alias("accepted"), (~accepted).cast("long").alias("refused"), F.lit(0).alias("current")
    ).unionByName(
        spark.createDataFrame([(name, None, 0, 0, 0) for name in ENTITIES], "table_name string, k string, accepted long, refused long, current int")
    )
    for e in ENTITIES.values():
        present = staged(spark, tables_dir, e, 2).select(F.lit(e.name).alias("table_name"), F.col(e.key).alias("k"))
        keys = keys.unionByName(
            present.select("*", F.lit(0).cast("long").alias("accepted"), F.lit(0).cast("long").alias("refused"), F.lit(1).alias("current"))
        )
    per_key = keys.groupBy("table_name", "k").agg(
        F.sum("accepted").alias("accepted"), F.sum("refused").alias("refused"), F.max("current").alias("current")
    )
    loaded = F.col("k").isNotNull() & (F.col("accepted") > 0)
    return per_key.groupBy("table_name").agg(
        F.sum(F.when(loaded, F.col("accepted")).otherwise(0)).alias("accepted_rows"),
        F.count(F.when(loaded & (F.col("current") == 0), 1)).alias("new_keys"),
        F.count(F.when(loaded & (F.col("current") == 1), 1)).alias("updated_keys"),
        F.sum("refused").alias("rejected_bundles"),
    )


# What some of these jobs return, stated in DuckDB SQL over the landed tables.
PURCHASE_PRICING_SQL = r"""
SELECT r.purchase_id, r.user_id, r.product, c.price AS unit_price, r.quantity,
       TRY_CAST(c.price * r.quantity AS DECIMAL(10,2)) AS total,
       CASE WHEN regexp_matches(r.requested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
            THEN TRY_CAST(r.requested_at AS TIMESTAMP) END AS "timestamp"
FROM purchase_requests r LEFT JOIN product_catalog c ON r.product = c.product
"""
PROFILE_SCAN_REJECTS_SQL = """
SELECT seq, status, reason FROM (
  SELECT seq, status,
         CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(body, '$.results') = 0 THEN 'no_results' END AS reason
  FROM api_responses) r
WHERE reason IS NOT NULL
"""
NORMALIZE_USERS_SQL = """
SELECT seq, "user".login.uuid AS user_id, "user".gender AS gender, "user".name.title AS title,
       "user".name.first AS first_name, "user".name.last AS last_name, "user".email AS email,
       "user".dob.date AS dob_date, "user".dob.age AS dob_age, "user".registered.date AS registered_date,
       "user".registered.age AS registered_age, "user".phone AS phone, "user".cell AS cell, "user".nat AS nat
FROM bundles
"""
NORMALIZE_PURCHASES_SQL = """
SELECT seq, purchase.purchase_id AS purchase_id, purchase.user_id AS user_id, purchase.product AS product,
       purchase.unit_price AS unit_price, purchase.quantity AS quantity, purchase.total AS total,
       purchase."timestamp" AS "timestamp"
FROM bundles
"""
NORMALIZE_LOGINS_SQL = duck.normalized(LOGINS)
NORMALIZE_LOCATIONS_SQL = duck.normalized(LOCATIONS)
CONFORMED_USERS_SQL = duck.conformed(USERS)
CONFORMED_LOGINS_SQL = duck.conformed(LOGINS)
CONFORMED_LOCATIONS_SQL = duck.conformed(LOCATIONS)
CONFORMED_PURCHASES_SQL = duck.conformed(PURCHASES)
BUNDLE_REJECTS_SQL = f"SELECT seq, reasons FROM ({duck.bundle_reasons()}) r WHERE len(reasons) > 0"
UPSERTED_USERS_SQL = duck.upserted(USERS, CONFORMED_USERS_SQL)
UPSERTED_LOGINS_SQL = duck.upserted(LOGINS, CONFORMED_LOGINS_SQL)
UPSERTED_LOCATIONS_SQL = duck.upserted(LOCATIONS, CONFORMED_LOCATIONS_SQL)
UPSERTED_PURCHASES_SQL = duck.upserted(PURCHASES, CONFORMED_PURCHASES_SQL)
LOADED_USERS_SQL = duck.upserted(USERS, duck.accepted(USERS))
LOADED_PURCHASES_SQL = duck.upserted(PURCHASES, duck.accepted(PURCHASES))
LATEST_PROFILE_BUNDLES_SQL = """
WITH ok AS (
  SELECT seq, json_extract_string(body, '$.results[0].login.uuid') AS user_id FROM api_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0),
p AS (SELECT user_id, max(seq) AS profile_seq FROM ok WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.purchase_id, r.user_id, p.profile_seq FROM purchase_requests r JOIN p ON p.user_id = r.user_id
"""
STAGING_LOAD_REPORT_SQL = " UNION ALL ".join(
    f"""(WITH a AS ({duck.accepted(e)}),
          k AS (SELECT "{e.key}" AS k, count(*) AS n FROM a WHERE "{e.key}" IS NOT NULL GROUP BY ALL),
          c AS (SELECT DISTINCT "{e.key}" AS k FROM staged_{e.name} WHERE version = 2)
     SELECT '{e.name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS accepted_rows,
            count(*) FILTER (WHERE c.k IS NULL) AS new_keys, count(*) FILTER (WHERE c.k IS NOT NULL) AS updated_keys,
            (SELECT count(*) FROM ({duck.bundle_reasons()}) r WHERE len(r.reasons) > 0) AS rejected_bundles
     FROM k LEFT JOIN c ON c.k = k.k)"""
    for e in ENTITIES.values()
)
# Of the refused bundles, those with a right purchase of a known buyer under a new key; several of one key are upserted.
RECOVERED_PURCHASES_SQL = f"""
WITH r AS (SELECT c.* FROM ({CONFORMED_PURCHASES_SQL}) c JOIN ({duck.bundle_reasons()}) b ON b.seq = c.seq
           WHERE len(b.reasons) > 0
             AND c.user_id IN (SELECT user_id FROM ({LOADED_USERS_SQL}) t)
             AND c.user_id IN (SELECT user_id FROM ({duck.upserted(LOGINS, duck.accepted(LOGINS))}) t)
             AND c.user_id IN (SELECT user_id FROM ({duck.upserted(LOCATIONS, duck.accepted(LOCATIONS))}) t)
             AND c.purchase_id NOT IN (SELECT purchase_id FROM ({LOADED_PURCHASES_SQL}) t))
SELECT seq, purchase_id, user_id, product, unit_price, quantity,
       last_value(total) OVER (PARTITION BY purchase_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total, "timestamp"
FROM r QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY seq) = 1
"""
