"""Staging upserts that change a single column on a key conflict.

Applied one row at a time, such an upsert inserts a new key whole and, for a
key already present, overwrites only the update column (NULL included).  The
bulk form gives the same table: the incoming rows are reduced per key to the
first row and the last update value, then full-outer-joined to the current
table.  Choices are made on row presence, never with ``coalesce``, because an
incoming NULL must overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partial_upsert(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    update_column: str,
    order: Sequence[str] = ("seq",),
    broadcast_keys_up_to: int | None = None,
    incoming_keys: int | None = None,
) -> DataFrame:
    """The table after applying ``incoming`` in ``order`` to ``current``.

    ``current`` holds one row per key with the table's columns; ``incoming``
    has the same columns plus the order columns.  Keys compare exactly.

    A load usually touches few keys of a large table.  With
    ``broadcast_keys_up_to`` set, the incoming keys are counted first; when
    there are at most that many, they are broadcast and the rows of keys
    they do not touch pass through without any shuffle of the table, so only
    the touched rows are joined.  Above the limit, or without it, the whole
    table is full-outer-joined by key.  ``incoming_keys``, when the caller
    already knows it, saves the count.
    """
    columns = current.columns
    reduced = _reduce_incoming(incoming, key, update_column, columns, order)
    if broadcast_keys_up_to is not None:
        n_keys = reduced.count() if incoming_keys is None else incoming_keys
        if n_keys <= broadcast_keys_up_to:
            keys = F.broadcast(reduced.select(key))
            untouched = current.join(keys, key, "left_anti")
            touched = current.join(keys, key, "left_semi")
            return untouched.select(*columns).unionByName(
                _merge(touched, reduced, key, update_column, columns)
            )
    return _merge(current, reduced, key, update_column, columns)


def replay_upserts(rows: DataFrame, key: str, update_column: str, order: Sequence[str]) -> DataFrame:
    """The table that upserts of ``rows`` in ``order`` make of an empty one; rows without a key don't count."""
    columns = [c for c in rows.columns if c not in order]
    reduced = _reduce_incoming(rows, key, update_column, columns, order)
    picked = {key: F.col(key), update_column: F.col("_last.v").alias(update_column)}
    return reduced.select(*[picked.get(c, F.col(f"_first.{c}")) for c in columns])


def _reduce_incoming(incoming, key, update_column, columns, order) -> DataFrame:
    """Per key: the first incoming row and the last update value, by ``order``."""
    order_col = F.struct(*[F.col(c) for c in order])
    return (
        incoming.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in columns if c != key]), order_col).alias("_first"),
            F.max_by(F.struct(F.col(update_column).alias("v")), order_col).alias("_last"),
        )
        .withColumn("_in", F.lit(True))
    )


def _merge(current, reduced, key, update_column, columns) -> DataFrame:
    cur = current.select(
        F.col(key), F.struct(*[F.col(c) for c in columns if c != key]).alias("_cur"), F.lit(True).alias("_has")
    )
    joined = cur.join(reduced, key, "full_outer")
    has_current = F.col("_has").isNotNull()
    has_incoming = F.col("_in").isNotNull()
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c == update_column:
            out.append(F.when(has_incoming, F.col("_last.v")).otherwise(F.col(f"_cur.{c}")).alias(c))
        else:
            out.append(F.when(has_current, F.col(f"_cur.{c}")).otherwise(F.col(f"_first.{c}")).alias(c))
    return joined.select(*out)
