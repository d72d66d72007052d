"""Jobs that decode the change feed and audit its health.

All of them read the landed message log.  Decoding is a projection with one
JSON parse per message and no shuffle; per-key questions add one shuffle on
the key, with a partial aggregation before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, LOCATIONS, LOGINS, PURCHASES, USERS, EntitySpec
from rowtide.functions.wire import millis_to_time, parse_json, text_field
from rowtide.operators import envelope
from rowtide.plans import duck
from rowtide.operators.keyed import clean_entity, first_by_key, next_order, previous_max, required_filter
from rowtide.plans.common import entity_messages, messages, topic_of, work_dir

FEED_TOPICS = [topic_of(e) for e in ENTITIES.values()]


def decoded(spark: SparkSession, tables_dir: str, entity: EntitySpec) -> DataFrame:
    """After-image rows of one entity's topic (see :func:`envelope.after_images`)."""
    return envelope.after_images(entity_messages(spark, tables_dir, entity), entity)


def cdc_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users after-images, one row per counting message."""
    return decoded(spark, tables_dir, USERS)


def cdc_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins after-images, hashes and passwords copied unchanged."""
    return decoded(spark, tables_dir, LOGINS)


def cdc_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations after-images, the street number as text."""
    return decoded(spark, tables_dir, LOCATIONS)


def cdc_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases after-images with money and time decoded from their wire forms."""
    return decoded(spark, tables_dir, PURCHASES)


def purchase_wire_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase money and time as sent beside their typed values."""
    return envelope.purchase_wire_values(entity_messages(spark, tables_dir, PURCHASES))


def decode_wrapped_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event fields of every purchases message, lenient: NULLs where unparseable."""
    return envelope.envelope_fields(entity_messages(spark, tables_dir, PURCHASES), PURCHASES)


def decode_bare_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users messages read as bare envelopes, no filter (only unwrapped payloads give values)."""
    return envelope.decode_bare(entity_messages(spark, tables_dir, USERS), USERS)


def required_filter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users after-images with a user_id and an email."""
    return required_filter(cdc_users(spark, tables_dir), ["user_id", "email"])


def dedup_first_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first users after-image per user_id in log order."""
    rows = cdc_users(spark, tables_dir)
    return first_by_key(rows, "user_id")


def clean_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins cleaned: username required, then the first row per user_id."""
    return clean_entity(cdc_logins(spark, tables_dir), LOGINS)


def clean_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations cleaned: city required, then the first row per user_id."""
    return clean_entity(cdc_locations(spark, tables_dir), LOCATIONS)


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases cleaned: user_id required, then the first row per purchase_id."""
    return clean_entity(cdc_purchases(spark, tables_dir), PURCHASES)


def feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting changes of all four topics, each log position once.

    Columns: ``topic, partition, offset, log_time, op, ts_ms, entity_key``.
    One scan and one JSON parse serve all four topics: the parse schema holds
    only the event fields and every entity's key, and the key is picked by
    topic.  Copies of a message are identical, so ``distinct`` removes them
    with a hash aggregation.
    """
    entities = list(ENTITIES.values())
    keys = sorted({e.key for e in entities})
    schema = T.StructType(
        [
            T.StructField(
                "payload",
                T.StructType(
                    [
                        T.StructField("after", T.StructType([T.StructField(k, T.StringType()) for k in keys])),
                        T.StructField("op", T.StringType()),
                        T.StructField("ts_ms", T.LongType()),
                    ]
                ),
            )
        ]
    )
    m = messages(spark, tables_dir).filter(F.col("topic").isin([topic_of(e) for e in entities]))
    parsed = m.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        "value",
        F.inline(F.array(F.struct(parse_json(envelope.message_text(m), schema).alias("_env")))),
    )
    key = None
    for e in entities:
        pick = text_field(f"_env.payload.after.{e.key}", F.col("value").cast("string"), f"$.payload.after.{e.key}")
        key = F.when(F.col("topic") == topic_of(e), pick) if key is None else key.when(F.col("topic") == topic_of(e), pick)
    changes = parsed.select(
        "topic",
        "partition",
        "offset",
        "log_time",
        F.col("_env.payload.op").alias("op"),
        F.col("_env.payload.ts_ms").alias("ts_ms"),
        key.alias("entity_key"),
    )
    return changes.filter(F.col("entity_key").isNotNull()).distinct()


def decode_quarantine(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Feed messages that give no after-image, with the first reason that applies.

    They are written to ``quarantine`` in the work folder, beside any serving
    tables there, and returned as read back.  Each run adds a folder of its own.
    """
    found = envelope.quarantine(messages(spark, tables_dir), {topic_of(e): e.key for e in ENTITIES.values()})
    path = f"{work_dir(spark, 'decode-quarantine', work)}/quarantine/run={uuid.uuid4().hex}"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def feed_op_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and kind of event, counted with and without repeats."""
    m = messages(spark, tables_dir)
    kinds = m.select("topic", "partition", "offset", envelope.message_kind(m).alias("op"))
    return kinds.groupBy("topic", "op").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition", "offset").alias("distinct_messages"),
    )


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log positions delivered more than once, and whether the copies agree.

    Copies are compared by a 64-bit hash, so no key or value is shuffled.
    """
    m = messages(spark, tables_dir)
    # A hash skips NULLs, so it also takes in which of the two is NULL.
    content = F.xxhash64("key", F.col("key").isNull(), "value", F.col("value").isNull())
    grouped = (
        m.select("topic", "partition", "offset", content.alias("_content"))
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_content").alias("_low"), F.max("_content").alias("_high"))
    )
    same = F.col("_low") == F.col("_high")
    return grouped.filter(F.col("copies") > 1).select(
        "topic", "partition", "offset", "copies", same.alias("same_content")
    )


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose event time is behind an earlier change of the same key.

    A running maximum of ``ts_ms`` over the key's earlier changes in log order,
    computed block by block so that a hot key is not scanned by one task.
    """
    changes = feed_changes(spark, tables_dir).filter(F.col("ts_ms").isNotNull())
    scanned = previous_max(changes, ["topic", "entity_key"], "offset", "ts_ms", out="_prev_max")
    return scanned.filter(F.col("_prev_max") > F.col("ts_ms")).select(
        "topic",
        "partition",
        "offset",
        "entity_key",
        "ts_ms",
        F.try_subtract("_prev_max", "ts_ms").alias("behind_ms"),
    )


def key_churn_top(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per topic, the ``top`` keys with the most changes (ties by key)."""
    counts = feed_changes(spark, tables_dir).groupBy("topic", "entity_key").agg(
        F.count(F.lit(1)).alias("changes")
    )
    w = Window.partitionBy("topic").orderBy(F.desc("changes"), F.asc("entity_key"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "topic", F.col("rank").cast("int").alias("rank"), "entity_key", "changes"
    )


def feed_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of log time minus event time per topic.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across the shuffle; its rank error is at most ``1/accuracy``.
    """
    changes = feed_changes(spark, tables_dir).filter(millis_to_time("ts_ms").isNotNull())
    lag = F.unix_millis(F.col("log_time")) - F.col("ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        changes.groupBy("topic")
        .agg(q.alias("_q"))
        .select(
            "topic",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first counting change is a create, per UTC day of that change."""
    rows = envelope.change_rows(entity_messages(spark, tables_dir, USERS), USERS).select(
        "partition", "offset", "op", "ts_ms", "user_id"
    )
    first = first_by_key(rows, "user_id")
    return (
        first.filter((F.col("op") == "c") & F.col("ts_ms").isNotNull())
        .groupBy(F.to_date(millis_to_time("ts_ms")).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase_id once, with the values of its lowest-offset message."""
    return first_by_key(cdc_purchases(spark, tables_dir), "purchase_id")


def buyers_per_day_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per UTC day (HyperLogLog++, relative error ``rsd``)."""
    p = first_purchases(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    return p.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers")
    )


def user_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every user row: each after-image is valid until the key's next event."""
    events = envelope.change_events(entity_messages(spark, tables_dir, USERS), USERS).distinct()
    history = next_order(events, ["user_id"], "offset", out="to_offset")
    return history.filter(~F.col("deleted")).select(
        F.col("offset").alias("from_offset"),
        "to_offset",
        millis_to_time("ts_ms").alias("changed_at"),
        F.col("to_offset").isNull().alias("is_current"),
        *USERS.columns,
    )



def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing from the landed log, per topic and partition.

    A log keeps offsets rising with gaps (compaction, transaction markers),
    so a gap is not by itself a loss; listing them lets an operator match
    holes against the broker's retention and compaction.  One row per pair of
    consecutive landed offsets more than one apart: ``first_missing`` to
    ``last_missing`` inclusive.  The scan runs block-wise, so a large
    partition is not read by one task.
    """
    positions = messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    scanned = next_order(positions, ["topic", "partition"], "offset", out="_next")
    return scanned.filter(F.col("_next") > F.col("offset") + 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def feed_changes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting change events per topic, operation and UTC day of the event time.

    Each log position counts once; events without ``ts_ms`` are left out.
    """
    changes = feed_changes(spark, tables_dir).filter(F.col("ts_ms").isNotNull())
    return changes.groupBy(
        "topic", "op", F.to_date(millis_to_time("ts_ms")).alias("day")
    ).agg(F.count(F.lit(1)).alias("changes"))

# What some of these jobs return, stated in DuckDB SQL over the landed tables.
CDC_USERS_SQL = duck.after_images(USERS)
CDC_LOGINS_SQL = duck.after_images(LOGINS)
CDC_LOCATIONS_SQL = duck.after_images(LOCATIONS)
CDC_PURCHASES_SQL = duck.after_images(PURCHASES)
REQUIRED_FILTER_USERS_SQL = f"SELECT * FROM ({CDC_USERS_SQL}) a WHERE user_id IS NOT NULL AND email IS NOT NULL"
DEDUP_FIRST_USERS_SQL = duck.first(USERS)
CLEAN_LOGINS_SQL = duck.first(LOGINS, ["user_id", "username"])
CLEAN_LOCATIONS_SQL = duck.first(LOCATIONS, ["user_id", "city"])
CLEAN_PURCHASES_SQL = duck.first(PURCHASES, ["purchase_id", "user_id"])
DECODE_WRAPPED_PURCHASES_SQL = f"""
WITH {duck.messages_cte(PURCHASES)}
SELECT partition, "offset",
       CASE WHEN json_type(v, '$.payload.op') = 'VARCHAR' THEN json_extract_string(v, '$.payload.op') END AS op,
       {duck.json_long('v', "'$.payload.ts_ms'")} AS ts_ms,
       json_extract_string(v, '$.payload.before.purchase_id') AS before_key,
       json_extract_string(v, '$.payload.after.purchase_id') AS after_key
FROM m
"""
FEED_OP_COUNTS_SQL = """
WITH m AS (
  SELECT topic, partition, "offset", value,
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
  FROM change_messages)
SELECT topic,
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN json_extract_string(v, '$.payload.op') IS NOT NULL THEN json_extract_string(v, '$.payload.op')
            ELSE 'unparsed' END AS op,
       count(*) AS messages,
       count(DISTINCT (partition, "offset")) AS distinct_messages
FROM m GROUP BY ALL
"""
REPLAYED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT (coalesce(hex(key), '<null>'), coalesce(hex(value), '<null>'))) = 1 AS same_content
FROM change_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""
FEED_CHANGES_SQL = duck.feed_changes()
LATE_CHANGES_SQL = f"""
WITH c AS (SELECT * FROM ({FEED_CHANGES_SQL}) c WHERE ts_ms IS NOT NULL),
p AS (SELECT *, max(ts_ms) OVER (PARTITION BY topic, entity_key ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c)
SELECT topic, partition, "offset", entity_key, ts_ms, prev - ts_ms AS behind_ms FROM p WHERE prev > ts_ms
"""
KEY_CHURN_TOP_SQL = f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, entity_key, changes FROM (
  SELECT topic, entity_key, count(*) AS changes,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, entity_key) AS rank
  FROM ({FEED_CHANGES_SQL}) c GROUP BY topic, entity_key) r
WHERE rank <= 10
"""
NEW_USERS_PER_DAY_SQL = f"""
WITH u AS (SELECT * FROM ({FEED_CHANGES_SQL}) c WHERE topic = 'src01.profile_store.users'
           QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY "offset", partition) = 1)
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS new_users FROM u
WHERE op = 'c' AND ts_ms IS NOT NULL GROUP BY ALL
"""
DECODE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""(SELECT DISTINCT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN NOT coalesce(json_valid(try(decode(value))), FALSE) THEN 'unparseable'
            WHEN coalesce(json_type(decode(value), '$.payload'), 'NULL') <> 'OBJECT' THEN 'no_payload'
            WHEN coalesce(json_type(decode(value), '$.payload.after'), 'NULL') <> 'OBJECT' THEN 'delete'
            WHEN json_extract_string(decode(value), '$.payload.after.{e.key}') IS NULL THEN 'null_key' END AS reason,
       try(decode(value)) AS value_text
     FROM change_messages
     WHERE topic = '{duck.TOPIC_PREFIX}{e.name}'
       AND (value IS NULL OR NOT coalesce(json_valid(try(decode(value))), FALSE)
            OR json_extract_string(decode(value), '$.payload.after.{e.key}') IS NULL))"""
    for e in ENTITIES.values()
)
USER_CHANGE_HISTORY_SQL = f"""
WITH {duck.messages_cte(USERS)},
e AS (
  SELECT DISTINCT partition, "offset", {duck.json_long('v', "'$.payload.ts_ms'")} AS ts_ms, FALSE AS deleted,
         {", ".join(duck.after_column(USERS, c) for c in USERS.columns)}
  FROM m WHERE json_extract_string(v, '$.payload.after.user_id') IS NOT NULL
  UNION ALL
  SELECT DISTINCT partition, "offset", NULL, TRUE, json_extract_string(v, '$.payload.before.user_id'),
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM m WHERE json_extract_string(v, '$.payload.op') = 'd'
    AND json_extract_string(v, '$.payload.after.user_id') IS NULL
    AND json_extract_string(v, '$.payload.before.user_id') IS NOT NULL),
h AS (SELECT *, lead("offset") OVER (PARTITION BY user_id ORDER BY "offset") AS to_offset FROM e)
SELECT "offset" AS from_offset, to_offset, epoch_ms(ts_ms) AS changed_at, to_offset IS NULL AS is_current,
       {duck.quoted(USERS.columns)}
FROM h WHERE NOT deleted
"""
FEED_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM change_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM p)
SELECT topic, partition, "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""
FEED_CHANGES_PER_DAY_SQL = f"""
SELECT topic, op, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS changes
FROM ({FEED_CHANGES_SQL}) c WHERE ts_ms IS NOT NULL GROUP BY ALL
"""
PURCHASE_WIRE_VALUES_SQL = f"""
WITH {duck.messages_cte(PURCHASES)}
SELECT partition, "offset",
       json_extract_string(v, '$.payload.after.unit_price') AS unit_price_wire,
       json_extract_string(v, '$.payload.after.total') AS total_wire,
       {duck.json_long('v', "'$.payload.after.timestamp'")} AS timestamp_wire,
       {duck.money("json_extract_string(v, '$.payload.after.unit_price')")} AS unit_price,
       {duck.money("json_extract_string(v, '$.payload.after.total')")} AS total,
       epoch_ms({duck.json_long('v', "'$.payload.after.timestamp'")}) AS "timestamp"
FROM m WHERE json_extract_string(v, '$.payload.after.purchase_id') IS NOT NULL
"""
DECODE_BARE_USERS_SQL = f"""
WITH {duck.messages_cte(USERS)}
SELECT partition, "offset", {", ".join(duck.after_column(USERS, c, image="$.after") for c in USERS.columns)}
FROM m
"""
