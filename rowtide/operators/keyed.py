"""Per-key reductions: latest row, first row, cleaning.

Each reduction is one ``groupBy`` with ``max_by``/``min_by`` over a struct of
the row, so Spark plans a partial aggregation before the shuffle: a hot key
is cut to one row per input partition before it reaches its reducer, and
the whole row never has to sit in one task with the rest of its key.  The
order is an explicit argument that must be unique within a key (log offset,
then partition); file order and generated ids are never relied on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.entities import EntitySpec

LOG_ORDER = ("offset", "partition")


def _reduce(rows: DataFrame, key: str, order: Sequence[str], pick) -> DataFrame:
    others = [c for c in rows.columns if c != key]
    order_col = F.struct(*[F.col(c) for c in order])
    picked = pick(F.struct(*[F.col(c) for c in others]), order_col).alias("_row")
    return rows.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_by_key(rows: DataFrame, key: str, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The row with the highest ``order`` for every ``key``, kept whole.

    NULL keys form one group of their own; callers drop them first where a
    NULL key does not count (decoded feeds never carry one).
    """
    return _reduce(rows, key, order, F.max_by).select(*rows.columns)


def first_by_key(rows: DataFrame, key: str, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The row with the lowest ``order`` for every ``key``, kept whole."""
    return _reduce(rows, key, order, F.min_by).select(*rows.columns)


def dedup_by_key(rows: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order`` when given, otherwise any one.

    Without an order the survivor is whichever row Spark meets first, which
    depends on partitioning; pass the log position whenever the choice matters.
    """
    if order is None:
        return rows.dropDuplicates([key])
    return first_by_key(rows, key, order)


def required_filter(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN); empty strings stay."""
    return rows.dropna(how="any", subset=list(columns))


def clean_entity(rows: DataFrame, entity: EntitySpec, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Required-column filter, then the first remaining row per key.

    Filtering first means an invalid first row does not claim its key.
    """
    required = [entity.key, *[c for c in entity.required if c != entity.key]]
    return first_by_key(required_filter(rows, required), entity.key, order)


def latest_applying_deletes(
    events: DataFrame, key: str, order: Sequence[str] = LOG_ORDER, deleted: str = "deleted"
) -> DataFrame:
    """Latest event per key, then drop keys whose latest event is a delete.

    Delete markers take part in the reduction and are removed only after it,
    so a delete hides every earlier image and a later create shows again.
    """
    latest = latest_by_key(events, key, order)
    return latest.filter(~F.col(deleted)).drop(deleted)


# Ordered per-key scans ------------------------------------------------------
#
# A window over a whole key puts all of that key's rows in one task, and one
# key may hold a large share of a feed.  These scans split every key's log
# into blocks of ``block`` consecutive offsets: the per-row work runs in one
# window per (key, block), and only one summary row per block crosses blocks.

DEFAULT_BLOCK = 1_000_000


def _block(order: str, block: int):
    return F.floor(F.col(order) / F.lit(block)).cast("bigint")


def previous_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str = "previous_max",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows with a lower ``order``.

    ``order`` must be unique within a key.  NULL when there is no such row.
    """
    keys = list(keys)
    with_block = rows.withColumn("_blk", _block(order, block))
    summary = with_block.groupBy(*keys, "_blk").agg(F.max(value).alias("_blk_max"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_blk", F.max("_blk_max").over(across).alias("_carry"))
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_block.withColumn("_in_max", F.max(value).over(within))
    joined = scanned.join(carry, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_in_max", "_carry")).drop("_blk", "_in_max", "_carry")


def as_of(
    rows: DataFrame, history: DataFrame, key: str, at: str, since: str, version: str, out: str, block: int = 3_600_000
) -> DataFrame:
    """``rows`` with ``out``: the struct of ``history`` columns that held for their ``key`` at their time ``at``.

    That is the history row with the highest ``since`` not after ``at``; among
    equal ones the highest ``version`` wins.  Times are in milliseconds.  ``out`` is
    NULL where the key or the time is, or where nothing held yet; rows are never
    dropped or multiplied.  A key's time line is scanned in blocks of ``block``
    milliseconds, so that a busy key is spread over many tasks.
    """
    state = F.struct(since, version, *[c for c in history.columns if c not in (key, since, version)])
    held = history.filter(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        key, (F.col(since) * 2).alias("_order"), state.alias("_state"), F.lit(None).cast(rows.schema).alias("_row")
    )
    nothing = F.lit(None).cast(held.schema["_state"].dataType)
    row = F.struct(*[F.col(c) for c in rows.columns])
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    # What starts at the very moment of a row already holds for it.
    asked = rows.filter(known).select(key, (F.col(at) * 2 + 1).alias("_order"), nothing.alias("_state"), row.alias("_row"))
    found = previous_max(held.unionByName(asked), [key], "_order", "_state", out, 2 * block).filter(F.col("_row").isNotNull())
    return found.select("_row.*", out).unionByName(rows.filter(~known).withColumn(out, nothing))


def next_order(
    rows: DataFrame, keys: Sequence[str], order: str, out: str = "next_order", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``out``: the key's next ``order`` value after this row's, NULL for the last."""
    keys = list(keys)
    with_block = rows.withColumn("_blk", _block(order, block))
    summary = with_block.groupBy(*keys, "_blk").agg(F.min(order).alias("_blk_first"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    following = summary.select(*keys, "_blk", F.lead("_blk_first").over(across).alias("_next_blk"))
    within = Window.partitionBy(*keys, "_blk").orderBy(order)
    scanned = with_block.withColumn("_next_in", F.lead(order).over(within))
    joined = scanned.join(following, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.coalesce("_next_in", "_next_blk")).drop("_blk", "_next_in", "_next_blk")


def sequence_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spread: str,
    out: str = "sequence",
) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``keys`` group, in (``spread``, ``order``) order.

    ``spread`` is an integer column that splits a group into sub-groups (for
    example a hash bucket of the row's key).  Rows are numbered within each
    sub-group by a window, and each sub-group starts after the total count of
    the sub-groups before it, so no task ever holds a whole group.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys, spread).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(spread).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, spread, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, spread).orderBy(*order)
    numbered = rows.withColumn("_rn", F.row_number().over(within))
    joined = numbered.join(starts, [*keys, spread], "left")
    return joined.withColumn(out, (F.col("_start") + F.col("_rn") - 1).cast("bigint")).drop("_start", "_rn")
