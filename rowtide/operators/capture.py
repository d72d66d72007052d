"""Producing change events from staging tables, and publishing them as messages.

Two ways to capture a table: an initial snapshot turns every row into an
``op = 'r'`` event, and a version diff compares two versions of a table by
key and emits ``c``, ``u`` and ``d`` events with both images.  A diff sees the
net change between the versions (at most one event per key), whereas a log
reader sees every step.  :func:`publish` turns events into keyed envelope
messages with the columns of the Kafka source, a tombstone after each delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.entities import EntitySpec
from rowtide.functions.wire import money_to_wire, time_to_millis
from rowtide.operators.keyed import sequence_numbers


def snapshot_events(table: DataFrame, entity: EntitySpec) -> DataFrame:
    """Initial-load events: ``op = 'r'``, no before image, the row as after image."""
    return table.select(
        F.lit("r").alias("op"),
        F.col(entity.key).alias("message_key"),
        F.lit(None).cast(entity.staging_schema()).alias("before"),
        F.struct(*[F.col(c) for c in entity.columns]).alias("after"),
    )


def diff_changes(old: DataFrame, new: DataFrame, entity: EntitySpec) -> DataFrame:
    """Change events that turn ``old`` into ``new``, compared by key.

    ``c`` for a key only in new, ``d`` for a key only in old, ``u`` when any
    column differs (NULL equals NULL, text compared exactly).  ``changed``
    lists the differing columns by name for ``u`` and is NULL otherwise.

    Both versions go through one aggregation by key instead of a full outer
    join: one shuffle, and rows sharing a key within a version (copies) fold
    into one.
    """
    return compare(old, new, entity).filter(F.col("op").isNotNull())


def compare(old: DataFrame, new: DataFrame, entity: EntitySpec) -> DataFrame:
    """:func:`diff_changes` with the unchanged keys too, whose ``op`` is NULL."""
    image = F.struct(*[F.col(c) for c in entity.columns])
    both = old.select(entity.key, F.lit(1).alias("_v"), image.alias("_img")).unionByName(
        new.select(entity.key, F.lit(2).alias("_v"), image.alias("_img"))
    )
    return _compare_paired(both, entity)


def diff_versions(table: DataFrame, entity: EntitySpec, old: int, new: int, version: str = "version") -> DataFrame:
    """:func:`diff_changes` between two versions kept in one table, read in one scan."""
    image = F.struct(*[F.col(c) for c in entity.columns])
    both = table.filter(F.col(version).isin(old, new)).select(
        entity.key, F.when(F.col(version) == old, F.lit(1)).otherwise(F.lit(2)).alias("_v"), image.alias("_img")
    )
    return _compare_paired(both, entity).filter(F.col("op").isNotNull())


def _compare_paired(both: DataFrame, entity: EntitySpec) -> DataFrame:
    others = [c for c in entity.columns if c != entity.key]
    paired = both.groupBy(entity.key).agg(
        F.max(F.when(F.col("_v") == 1, F.col("_img"))).alias("_old"),
        F.max(F.when(F.col("_v") == 2, F.col("_img"))).alias("_new"),
    )
    differs = [
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(others)
    ]
    changed = F.array_compact(F.array(*differs))
    op = (
        F.when(F.col("_old").isNull(), F.lit("c"))
        .when(F.col("_new").isNull(), F.lit("d"))
        .when(F.size(changed) > 0, F.lit("u"))
    )
    return paired.select(
        F.col(entity.key).alias("message_key"),
        op.alias("op"),
        F.col("_old").alias("before"),
        F.col("_new").alias("after"),
        F.when(op == "u", changed).alias("changed"),
    )


def _wire_image(image: str, entity: EntitySpec) -> Column:
    """A staging image in wire form: money as base64 bytes, time as epoch millis."""
    cols = []
    for f in entity.fields:
        c = F.col(f"{image}.{f.name}")
        if f.kind == "money":
            c = money_to_wire(c)
        elif f.kind == "time":
            c = time_to_millis(c)
        cols.append(c.alias(f.name))
    return F.when(F.col(image).isNotNull(), F.struct(*cols))


def envelope_messages(
    events: DataFrame,
    entity: EntitySpec,
    prefix: str = "src01",
    database: str = "profile_store",
    partitions: int = 4,
) -> DataFrame:
    """Keyed envelope messages of ``events`` on topic ``<prefix>.<database>.<table>``.

    ``events`` has ``message_key, op, before, after, ts_ms`` and ``phase``, an
    integer that orders batches of events (a snapshot before a diff).  Each
    delete is followed by a tombstone with the same key (``_step`` 1).  A key
    always goes to the same partition (hash of the key).  Columns: ``key,
    value, topic, partition, timestamp, timestampType, op, message_key,
    phase, _step``; :func:`publish` adds log offsets.
    """
    topic = entity.topic(prefix, database)
    key_json = F.to_json(
        F.struct(
            F.struct(F.lit("struct").alias("type"), F.lit(f"{topic}.Key").alias("name")).alias("schema"),
            F.struct(F.col("message_key").alias(entity.key)).alias("payload"),
        )
    )
    payload = F.struct(
        _wire_image("before", entity).alias("before"),
        _wire_image("after", entity).alias("after"),
        F.struct(
            F.lit(prefix).alias("name"), F.lit(database).alias("db"), F.lit(entity.name).alias("table")
        ).alias("source"),
        F.col("op").alias("op"),
        F.col("ts_ms").alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )
    value_json = F.to_json(
        F.struct(
            F.struct(F.lit("struct").alias("type"), F.lit(f"{topic}.Envelope").alias("name")).alias("schema"),
            payload.alias("payload"),
        ),
        {"ignoreNullFields": "false"},
    )
    # A delete is followed by a tombstone: one pass emits both steps.
    steps = F.explode(F.when(F.col("op") == "d", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    stepped = events.select("message_key", "phase", "op", "ts_ms", "before", "after", steps.alias("_step"))
    is_change = F.col("_step") == 0
    changes = stepped.select(
        "message_key",
        "phase",
        "_step",
        F.when(is_change, F.col("op")).alias("op"),
        F.col("ts_ms"),
        F.when(is_change, value_json.cast("binary")).alias("value"),
    )
    return changes.select(
        F.when(F.col("message_key").isNotNull(), key_json).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(F.col("message_key")), F.lit(partitions)).cast("int").alias("partition"),
        F.timestamp_millis(F.col("ts_ms")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "op",
        "message_key",
        "phase",
        "_step",
    )


def publish(
    events: DataFrame,
    entity: EntitySpec,
    prefix: str = "src01",
    database: str = "profile_store",
    partitions: int = 4,
    spread: int | None = None,
) -> DataFrame:
    """Messages of :func:`envelope_messages` with log offsets.

    Offsets rise per partition as a log's do, all of a phase before the next,
    a tombstone directly after its delete.  A partition is numbered bucket by
    bucket (``spread`` hash buckets of the key), so the work spreads over
    ``partitions * spread`` tasks; by default at least as many as the session's
    shuffle partitions.  Columns are those of the Kafka source
    plus ``op`` and ``message_key``.
    """
    if spread is None:
        shuffle = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = max(64, -(-shuffle // partitions))
    messages = envelope_messages(events, entity, prefix, database, partitions)
    bucketed = messages.withColumn(
        "_seq_group",
        F.col("phase") * F.lit(spread) + F.pmod(F.xxhash64(F.col("message_key")), F.lit(spread)),
    )
    numbered = sequence_numbers(bucketed, ["partition"], ["message_key", "_step"], "_seq_group", out="offset")
    return numbered.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "op", "message_key"
    )
