"""Erasing users that were deleted at the source from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import USERS
from rowtide.functions.wire import is_json, parse_json, text_field
from rowtide.operators.envelope import change_events, message_text
from rowtide.operators.keyed import latest_by_key

POSITION = ["topic", "partition", "offset"]
# A user_id field in JSON text, with its value as group 1.
USER_FIELD = r'"user_id"\s*:\s*("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s,{}\[\]]+)'


def deleted_users(messages: DataFrame) -> DataFrame:
    """``user_id`` of the users whose last event in their own topic is a delete."""
    events = change_events(messages, USERS).select("user_id", "deleted", "offset", "partition")
    return latest_by_key(events, "user_id").filter("deleted").select("user_id")


def _users_named(text: Column, parsed: Column, images: list[str]) -> list[Column]:
    """The user_id of each image, a path below the parsed JSON."""
    found = []
    for path in images:
        value = parsed
        for step in path.split("."):
            value = value[step]
        found.append(text_field(value["user_id"], text, f"$.{path}.user_id"))
    return found


def erasures(messages: DataFrame, users: DataFrame, feed_topics: list[str], redacted_topic: str) -> DataFrame:
    """What to do with the log positions that concern ``users``: ``action`` and the ``users`` each one names.

    A message concerns a user named by its key or by a row image in its value,
    wrapped or bare.  It is to be removed, but in ``redacted_topic`` only the
    user's id is.  Values of ``feed_topics`` that are no JSON may hold anyone's data,
    so they are removed too.  One row per position.
    """
    user = T.StructType([T.StructField("user_id", T.StringType())])
    images = T.StructType([T.StructField("before", user), T.StructField("after", user)])
    value_schema = T.StructType([T.StructField("payload", images), *images.fields])
    key_schema = T.StructType([T.StructField("payload", user)])
    text = messages.select(*POSITION, F.col("key").cast("string").alias("key"), message_text(messages).alias("value"))
    # The generator keeps each parse in one place.
    both = F.struct(parse_json("key", key_schema).alias("_key"), parse_json("value", value_schema).alias("_value"))
    parsed = text.select("*", F.inline(F.array(both)))
    named = _users_named(F.col("key"), F.col("_key"), ["payload"]) + _users_named(
        F.col("value"), F.col("_value"), ["payload.before", "payload.after", "before", "after"]
    )
    broken = F.col("topic").isin(feed_topics) & F.col("value").isNotNull() & F.col("_value").isNull() & ~is_json("value")
    read = parsed.select(*POSITION, broken.alias("broken"), F.array_distinct(F.array_compact(F.array(*named))).alias("named"))
    concerned = read.select(*POSITION, "broken", F.explode("named").alias("user_id")).join(users, "user_id", "left_semi")
    unreadable = read.filter("broken").select(*POSITION, "broken", F.lit(None).cast("string").alias("user_id"))
    redact = (F.col("topic") == redacted_topic) & ~F.bool_or("broken")
    return concerned.unionByName(unreadable).groupBy(*POSITION).agg(
        F.when(redact, "redact").otherwise("remove").alias("action"), F.collect_set("user_id").alias("users")
    )


def without_users(text: Column, users: Column) -> Column:
    """JSON text in which every user_id that is one of ``users`` is null, and all else is as it was."""
    sent = F.array_distinct(F.regexp_extract_all(text, F.lit(USER_FIELD), F.lit(1)))
    theirs = F.filter(sent, lambda v: F.array_contains(users, F.get_json_object(F.concat(F.lit('{"v":'), v, F.lit("}")), "$.v")))

    def blank(json: Column, sent_value: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(sent_value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.regexp_replace(json, F.concat(F.lit(r'("user_id"\s*:\s*)'), literal, F.lit(r"(?=[\s,}])")), F.lit("$1null"))

    return F.reduce(theirs, text, blank)


def erased(messages: DataFrame, found: DataFrame) -> DataFrame:
    """The log after the actions of :func:`erasures`; other messages are unchanged."""
    joined = messages.join(found, POSITION, "left").filter(F.col("action").isNull() | (F.col("action") == "redact"))

    def clean(name: str) -> Column:
        text = without_users(F.col(name).cast("string"), F.col("users"))
        return F.when(F.col("action").isNull(), F.col(name)).otherwise(text.cast("binary")).alias(name)

    return joined.select(*[clean(c) if c in ("key", "value") else F.col(c) for c in messages.columns])
