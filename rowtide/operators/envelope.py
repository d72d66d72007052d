"""Decoding change messages into typed rows.

A message value is UTF-8 JSON.  The wrapped form is
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_ms", ...}}``;
the bare form is the payload alone.  Values are parsed with a schema declared
from the entity spec, never inferred: unknown fields are ignored, missing
ones are NULL and a value that does not fit its type is NULL.  A value with
anything but white space around its JSON is unparseable as a whole, and an object
or a list is no key; in other text columns it stays as JSON text.  Time is parsed as
a long and money as a variant, which tells a JSON string from a number; both are
converted with native expressions afterwards, so that one odd field cannot erase
a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, MONEY, EntitySpec
from rowtide.functions.wire import (
    is_json,
    iso_time,
    json_string,
    millis_to_time,
    money_from_text,
    money_from_wire,
    parse_json,
    text_field,
)


def message_text(messages: DataFrame) -> Column:
    """The message value as text (UTF-8)."""
    return F.col("value").cast("string")


def _key_only(entity: EntitySpec) -> T.StructType:
    return T.StructType([T.StructField(entity.key, T.StringType())])


def wrapped_schema(
    entity: EntitySpec, full_before: bool = False, money: str = "base64", time: str = "millis"
) -> T.StructType:
    """Schema of a wrapped envelope for ``entity``.

    Only the parts the decoders read are declared; ``schema``, ``source`` and
    ``transaction`` are skipped by the parser.  ``before`` carries just the key
    unless ``full_before`` is set.
    """
    after = wire_schema(entity, money, time)
    before = after if full_before else _key_only(entity)
    payload = T.StructType(
        [
            T.StructField("before", before),
            T.StructField("after", after),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload)])


def bare_schema(wire: T.StructType) -> T.StructType:
    """Schema of a bare envelope with rows of ``wire``: ``{before, after, op}`` at top level."""
    return T.StructType(
        [
            T.StructField("before", wire),
            T.StructField("after", wire),
            T.StructField("op", T.StringType()),
        ]
    )


def serving_value(
    entity: EntitySpec,
    name: str,
    image: str = "after",
    money: str = "base64",
    time: str = "millis",
    parsed: bool = True,
) -> Column:
    """One after-image field converted from its wire type to its serving type.

    Wire encodings cannot be told apart from the text (``"1000"`` is both a
    number and valid base64), so they are arguments: ``money`` is
    ``"base64"`` (unscaled two's-complement bytes) or ``"plain"`` (a decimal
    number or its text); ``time`` is ``"millis"`` (epoch milliseconds) or
    ``"iso"`` (naive UTC ISO text).  The parse schema must match: see
    :func:`wire_schema`.  ``parsed=False`` reads base64 money from a text column.
    """
    f = entity.field(name)
    c = F.col(f"{image}.{name}")
    if f.kind == "number":
        return c.cast("string").alias(name)
    if f.kind == "money":
        if money == "base64":
            decoded = money_from_wire(json_string(c) if parsed else c)
        else:
            decoded = money_from_text(c).try_cast(MONEY)
        return decoded.cast("double").alias(name)
    if f.kind == "time":
        return (millis_to_time(c) if time == "millis" else iso_time(c)).alias(name)
    return c.alias(name)


def wire_schema(entity: EntitySpec, money: str = "base64", time: str = "millis") -> T.StructType:
    """Parse schema of an after-image for the given wire encodings."""
    fields = []
    for f in entity.wire_schema().fields:
        kind = entity.field(f.name).kind
        if kind == "time" and time == "iso":
            f = T.StructField(f.name, T.StringType())
        if kind == "money" and money == "base64":
            f = T.StructField(f.name, T.VariantType())
        fields.append(f)
    return T.StructType(fields)


def typed_values(rows: DataFrame, entity: EntitySpec, money: str = "base64", time: str = "millis") -> DataFrame:
    """Convert a whole feed's wire-form columns to serving types, other columns kept.

    ``rows`` holds the entity's columns as parsed from the wire (money as
    text, time as long or text).
    """
    wrapped = rows.select(*rows.columns, F.struct(*[F.col(c) for c in entity.columns]).alias("_wire"))
    converted = {c: serving_value(entity, c, "_wire", money, time, parsed=False) for c in entity.columns}
    return wrapped.select(*[converted.get(c, F.col(c)) for c in rows.columns])


def serving_columns(
    entity: EntitySpec, image: str = "after", money: str = "base64", time: str = "millis"
) -> list[Column]:
    return [serving_value(entity, n, image, money, time) for n in entity.columns]


def decode_wrapped(
    messages: DataFrame,
    entity: EntitySpec,
    full_before: bool = False,
    money: str = "base64",
    time: str = "millis",
) -> DataFrame:
    """Every message parsed leniently as a wrapped envelope.

    One row per input row with ``topic, partition, offset, log_time, op,
    ts_ms, before, after``; anything unparseable gives NULLs.  ``money`` and
    ``time`` name the wire encodings (see :func:`serving_value`).
    """
    parsed = parse_json(message_text(messages), wrapped_schema(entity, full_before, money, time))
    before = entity.columns if full_before else [entity.key]
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        "value",
        parsed.alias("_env"),
    ).select(
        "topic",
        "partition",
        "offset",
        "log_time",
        F.col("_env.payload.op").alias("op"),
        F.col("_env.payload.ts_ms").alias("ts_ms"),
        _image(entity, "payload.before", before).alias("before"),
        _image(entity, "payload.after", entity.columns).alias("after"),
    )


def _image(entity: EntitySpec, path: str, columns: list[str]) -> Column:
    """The row image at ``path`` of the parsed message ``_env``, its key checked to be no object or list."""
    image = F.col(f"_env.{path}")
    key = text_field(image[entity.key], F.col("value").cast("string"), f"$.{path}.{entity.key}")
    fields = [(key if name == entity.key else image[name]).alias(name) for name in columns]
    return F.when(image.isNotNull(), F.struct(*fields))


def change_rows(
    messages: DataFrame, entity: EntitySpec, money: str = "base64", time: str = "millis"
) -> DataFrame:
    """Counting change events with their typed after-image and event fields.

    A message counts when its after-image has a non-NULL key (an empty string
    counts).  Deletes, tombstones, unparseable or empty values, ``{}`` and
    unwrapped payloads give no row.  Columns: ``topic, partition, offset,
    log_time, op, ts_ms`` and the entity's serving columns.
    """
    decoded = decode_wrapped(messages, entity, money=money, time=time)
    # The generator keeps the parse in one place: a filter on the parsed key
    # cannot be pushed below it, so from_json is evaluated once per message.
    exploded = decoded.select(
        "topic",
        "partition",
        "offset",
        "log_time",
        "op",
        "ts_ms",
        F.inline(F.array(F.struct(F.col("after").alias("after")))),
    )
    return exploded.filter(F.col(f"after.{entity.key}").isNotNull()).select(
        "topic", "partition", "offset", "log_time", "op", "ts_ms", *serving_columns(entity, "after", money, time)
    )


def after_images(
    messages: DataFrame, entity: EntitySpec, money: str = "base64", time: str = "millis"
) -> DataFrame:
    """One typed after-image row per counting message: ``partition, offset`` and the columns."""
    return change_rows(messages, entity, money, time).select("partition", "offset", *entity.columns)


def purchase_wire_values(messages: DataFrame) -> DataFrame:
    """Purchase money and time as sent next to their typed values."""
    entity = ENTITIES["purchases"]
    decoded = decode_wrapped(messages, entity)
    exploded = decoded.select(
        "partition", "offset", F.inline(F.array(F.struct(F.col("after").alias("after"))))
    )
    return exploded.filter(F.col("after.purchase_id").isNotNull()).select(
        "partition",
        "offset",
        F.col("after.unit_price").cast("string").alias("unit_price_wire"),
        F.col("after.total").cast("string").alias("total_wire"),
        F.col("after.timestamp").alias("timestamp_wire"),
        money_from_wire(json_string("after.unit_price")).alias("unit_price"),
        money_from_wire(json_string("after.total")).alias("total"),
        millis_to_time("after.timestamp").alias("timestamp"),
    )


def decode_bare(messages: DataFrame, rows: EntitySpec | T.StructType) -> DataFrame:
    """Messages parsed as bare envelopes, the after-image expanded, no filter.

    ``rows`` is an entity, whose wire values are converted, or any row schema,
    whose fields are returned as parsed.  A wrapped message, a delete, a
    tombstone or an unparseable value gives NULL in every column of the row.
    """
    if isinstance(rows, T.StructType):
        wire, image = rows, F.col("_env.after")
        columns = [F.col("after").getField(name).alias(name) for name in rows.fieldNames()]
    else:
        wire, image = wire_schema(rows), _image(rows, "after", rows.columns)
        columns = serving_columns(rows, "after")
    parsed = parse_json(message_text(messages), bare_schema(wire))
    images = messages.select("partition", "offset", "value", parsed.alias("_env")).select("partition", "offset", image.alias("after"))
    return images.select("partition", "offset", *columns)


def envelope_fields(messages: DataFrame, entity: EntitySpec) -> DataFrame:
    """Event fields of every message: ``op, ts_ms, before_key, after_key``."""
    decoded = decode_wrapped(messages, entity)
    return decoded.select(
        "partition",
        "offset",
        "op",
        "ts_ms",
        F.col(f"before.{entity.key}").alias("before_key"),
        F.col(f"after.{entity.key}").alias("after_key"),
    )


def change_events(messages: DataFrame, entity: EntitySpec) -> DataFrame:
    """Creates, updates and deletes of one entity, keyed and typed.

    After-images with a non-NULL key give ``deleted = false``; deletes
    (``op = 'd'``) give ``deleted = true`` with the key taken from ``before``
    and NULL columns.  Tombstones and unparseable values are not events.
    """
    decoded = decode_wrapped(messages, entity)
    exploded = decoded.select(
        "topic",
        "partition",
        "offset",
        "log_time",
        "op",
        "ts_ms",
        F.inline(F.array(F.struct(F.col("before").alias("before"), F.col("after").alias("after")))),
    )
    is_change = F.col(f"after.{entity.key}").isNotNull()
    is_delete = (F.col("op") == "d") & F.col(f"before.{entity.key}").isNotNull() & ~is_change
    events = exploded.filter(is_change | is_delete)
    cols = []
    for name in entity.columns:
        value = serving_value(entity, name)
        if name == entity.key:
            value = F.when(is_change, F.col(f"after.{name}")).otherwise(F.col(f"before.{name}"))
        cols.append(value.alias(name))
    return events.select(
        "topic", "partition", "offset", "log_time", "op", "ts_ms", (~is_change).alias("deleted"), *cols
    )


def message_kind(messages: DataFrame) -> Column:
    """'r', 'c', 'u' or 'd' from a wrapped value; 'tombstone' or 'unparsed' otherwise."""
    op_schema = T.StructType(
        [T.StructField("payload", T.StructType([T.StructField("op", T.StringType())]))]
    )
    op = parse_json(message_text(messages), op_schema).getField("payload").getField("op")
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(op.isNotNull(), op)
        .otherwise(F.lit("unparsed"))
    )


def _quarantine_reason(keys: dict[str, str]) -> Column:
    """Why a message gives no after-image, or NULL when it decodes.

    Reads ``value_text``, ``_payload_missing`` and ``after`` as prepared by
    :func:`quarantine`.
    """
    text = F.col("value_text")
    key = F.coalesce(
        *[F.when(F.col("topic") == topic, text_field(f"after.{name}", text, f"$.payload.after.{name}")) for topic, name in keys.items()]
    )
    return (
        F.when(text.isNull(), F.lit("tombstone"))
        .when(F.col("_payload_missing") & ~is_json(text), F.lit("unparseable"))
        .when(F.col("_payload_missing"), F.lit("no_payload"))
        .when(F.col("after").isNull(), F.lit("delete"))
        .when(key.isNull(), F.lit("null_key"))
    )


def quarantine(messages: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Messages that give no after-image, with the first reason that applies.

    ``keys`` names the key column of each topic to look at; all topics are read
    in one scan.  One row per distinct ``(topic, partition, offset)``.
    """
    after = T.StructType([T.StructField(name, T.StringType()) for name in sorted(set(keys.values()))])
    payload = T.StructType([T.StructField("after", after), T.StructField("op", T.StringType())])
    schema = T.StructType([T.StructField("payload", payload)])
    position = ["topic", "partition", "offset", "value_text"]
    parsed = (
        messages.filter(F.col("topic").isin(*keys))
        .select("topic", "partition", "offset", message_text(messages).alias("value_text"))
        .select(*position, F.inline(F.array(F.struct(parse_json("value_text", schema).alias("_env")))))
    )
    flagged = parsed.select(
        *position, F.col("_env.payload").isNull().alias("_payload_missing"), F.col("_env.payload.after").alias("after")
    )
    out = flagged.select(
        "topic", "partition", "offset", _quarantine_reason(keys).alias("reason"), "value_text"
    ).filter(F.col("reason").isNotNull())
    # Copies at one log position are identical, so a hash distinct removes them.
    return out.distinct()
