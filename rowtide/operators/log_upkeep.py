"""Work on the change log itself: compacting it, and finding where it departs from the declared columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import EntitySpec
from rowtide.functions.wire import parse_json, text_field
from rowtide.operators.envelope import message_text, serving_value, wrapped_schema

POSITION = ["topic", "partition", "offset"]


def _by_topic(topics: dict[str, EntitySpec], pick) -> Column:
    return F.coalesce(*[F.when(F.col("topic") == topic, pick(entity)) for topic, entity in topics.items()])


def keyed_messages(messages: DataFrame, topics: dict[str, EntitySpec]) -> DataFrame:
    """Messages of ``topics`` as they are, with ``after_key`` and, for deletes, ``deleted_key``."""
    keys = T.StructType([T.StructField(k, T.StringType()) for k in sorted({e.key for e in topics.values()})])
    payload = T.StructType([T.StructField("before", keys), T.StructField("after", keys), T.StructField("op", T.StringType())])
    parsed = parse_json(message_text(messages), T.StructType([T.StructField("payload", payload)]))
    rows = messages.filter(F.col("topic").isin(*topics)).select("*", F.inline(F.array(F.struct(parsed.alias("_json")))))

    def key(image: str) -> Column:
        text = F.col("value").cast("string")
        return _by_topic(topics, lambda e: text_field(f"_json.payload.{image}.{e.key}", text, f"$.payload.{image}.{e.key}"))

    deleted = F.when(F.col("_json.payload.op") == "d", key("before"))
    return rows.select(*messages.columns, key("after").alias("after_key"), deleted.alias("deleted_key"))


def compacted(messages: DataFrame, topics: dict[str, EntitySpec]) -> DataFrame:
    """The messages that a full replay needs, unchanged, each log position once.

    Of a key in ``topics`` the latest after-image stays, and the latest delete if
    nothing followed it.  All messages of other topics stay.  Rows are reduced
    before they are shuffled, so of a busy key few messages travel.
    """
    message = F.struct(*messages.columns)
    keyed = keyed_messages(messages, topics)
    latest = keyed.groupBy("topic", F.coalesce("after_key", "deleted_key").alias("_key")).agg(
        F.max_by(F.when(F.col("after_key").isNotNull(), message), F.when(F.col("after_key").isNotNull(), F.col("offset"))).alias("image"),
        F.max_by(message, F.when(F.col("after_key").isNull(), F.col("offset"))).alias("delete"),
    )
    gone = F.col("image").isNull() | (F.col("delete.offset") > F.col("image.offset"))
    kept = F.array_compact(F.array("image", F.when(gone, F.col("delete"))))
    inner = latest.filter(F.col("_key").isNotNull()).select(F.inline(kept))
    others = messages.filter(~F.col("topic").isin(*topics)).groupBy(*POSITION).agg(F.first(message).alias("m")).select("m.*")
    return inner.unionByName(others)


def schema_drift(messages: DataFrame, entity: EntitySpec) -> DataFrame:
    """Where after-images of one topic depart from the columns of ``entity``.

    One row per ``topic``, ``field`` and ``drift``: 'unknown' for a field that is
    no column, 'missing' for a column that the image lacks, 'misfit' for a value
    that decoding turns into NULL.  ``messages`` counts log positions,
    ``first_seen`` and ``last_seen`` are log times.
    """
    text = F.col("value").cast("string")
    typed = parse_json(text, wrapped_schema(entity)).alias("_typed")
    raw = F.try_variant_get(parse_json(text, T.VariantType()), "$.payload.after", "variant").alias("_raw")
    images = messages.select(*POSITION, "timestamp", "value", F.inline(F.array(F.struct(typed, raw))))
    images = images.filter(F.schema_of_variant("_raw").startswith("OBJECT")).select("*", F.col("_typed.payload.after").alias("after"))
    names = F.map_keys(F.col("_raw").cast("map<string,variant>"))
    declared = F.array(*[F.lit(c) for c in entity.columns])

    def misfit(name: str) -> Column:
        value = serving_value(entity, name)
        if name == entity.key:
            value = text_field(value, text, f"$.payload.after.{name}")
        sent = F.try_variant_get("_raw", f"$.{name}", "variant")
        return F.when(sent.isNotNull() & (F.schema_of_variant(sent) != "VOID") & value.isNull(), F.lit(name))

    kinds = {
        "unknown": F.array_except(names, declared),
        "missing": F.array_except(declared, names),
        "misfit": F.array_compact(F.array(*[misfit(c) for c in entity.columns])),
    }

    def named(fields: Column, kind: str) -> Column:
        return F.transform(fields, lambda f: F.struct(f.alias("field"), F.lit(kind).alias("drift")))

    found = F.flatten(F.array(*[named(fields, kind) for kind, fields in kinds.items()]))
    rows = images.select(*POSITION, "timestamp", F.inline(found)).distinct()
    return rows.groupBy("topic", "field", "drift").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
