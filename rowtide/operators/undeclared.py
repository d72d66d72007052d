"""Decoding change messages of any table, with or without a declared row schema.

Messages come wrapped (``{schema, payload: {before, after, op}}``) or bare
(``{before, after, op}``).  Without a schema, the after-image is read as a variant
and every field it has is listed, so new tables and new fields need no change of code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.wire import parse_json, text_field
from rowtide.operators.envelope import message_text


def _is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def _member(variant: Column, name: str) -> Column:
    """The value of a field of a JSON object."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def image_fields(variant: Column) -> Column:
    """All fields of a JSON object as (name, value), by name: text as it is, numbers by their digits, the rest as JSON."""
    members = F.map_entries(variant.cast("map<string,variant>"))
    listed = F.transform(members, lambda m: F.struct(m["key"].alias("name"), m["value"].cast("string").alias("value")))
    return F.array_sort(listed)


def _one_by_one(rows: DataFrame, column: Column, name: str, *kept: str) -> DataFrame:
    """``column`` computed once per row, however often the next steps refer to it."""
    return rows.select(*kept, F.inline(F.array(F.struct(column.alias(name)))))


def after_images(messages: DataFrame) -> DataFrame:
    """The after-image of every message that has one, as a variant: ``topic, partition, offset, after``."""
    position = ["topic", "partition", "offset"]
    parsed = _one_by_one(messages, parse_json(message_text(messages), T.VariantType()), "json", *position)
    payload = _member(F.col("json"), "payload")
    envelope = F.when(_is_object(payload), payload).otherwise(F.col("json"))
    images = _one_by_one(parsed, F.when(_is_object(F.col("json")), _member(envelope, "after")), "after", *position)
    return images.filter(_is_object(F.col("after")))


def keyed_fields(messages: DataFrame, keys: dict[str, str], default_key: str) -> DataFrame:
    """Counting messages of any topic: ``id`` (topic and key), ``partition``, ``offset`` and ``fields``.

    ``keys`` names the key field of some topics, ``default_key`` that of all
    others.  A message counts if its after-image has a key that is text or a number.
    """
    images = after_images(messages)
    name = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(key)) for topic, key in keys.items()], F.lit(default_key))
    listed = _one_by_one(images, image_fields(F.col("after")), "fields", "topic", "partition", "offset", "after")
    nested = F.get(F.transform(F.filter("fields", lambda f: f["name"] == name), lambda f: f["value"]), 0)
    plain = F.coalesce(*[F.when(name == key, ~_nested(_member(F.col("after"), key))) for key in sorted({*keys.values(), default_key})])
    rows = listed.select(F.struct("topic", nested.alias("entity_key")).alias("id"), "partition", "offset", "fields", plain.alias("plain"))
    return rows.filter(F.col("id.entity_key").isNotNull() & F.col("plain")).drop("plain")


def _nested(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def declared_rows(messages: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Counting messages with their after-image in the columns of ``schema``, a row schema of the caller's.

    Values that do not fit their column are NULL.  Columns: ``partition``, ``offset`` and those of ``schema``.
    """
    image = T.StructType([T.StructField("after", schema)])
    form = T.StructType([T.StructField("payload", image), *image.fields])
    parsed = _one_by_one(messages, parse_json(message_text(messages), form), "json", "partition", "offset", "value")
    after = F.coalesce(F.col("json.payload.after"), F.col("json.after"))
    images = _one_by_one(parsed, after, "after", "partition", "offset", "value")
    text = F.col("value").cast("string")
    found = F.coalesce(*[text_field(F.col("after")[key].cast("string"), text, f"$.{path}.{key}") for path in ("payload.after", "after")])
    return images.filter(found.isNotNull()).select("partition", "offset", "after.*")
