"""Bounded groups of rows for work inside tasks, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import keep


def tiles(members: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Rows of ``members`` (which have a ``node``) with a ``tile`` and a ``side``, such that every pair of a group meets in one tile.

    Groups of one row are left out.  A group over ``rows`` rows is cut into parts;
    each pair of parts is a tile, in which only rows of unlike ``side`` are to be
    paired (both sides are 0 in the tile of a part with itself).  However large a
    group is, a tile holds about ``2 * rows`` rows at most.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / rows).cast("int")
    cut = (
        members.join(sizes, keys)
        .withColumn("_parts", parts)
        .withColumn("_part", F.pmod(F.xxhash64("node", F.lit("part")), F.col("_parts")).cast("int"))
    )
    other = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return (
        other.withColumn("tile", F.xxhash64(*keys, F.least("_part", "_other"), F.greatest("_part", "_other")))
        .withColumn("side", (F.col("_part") > F.col("_other")).cast("int"))
        .drop("_n", "_parts", "_part", "_other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables in which no group is cut, with the bounds of their groups; rows must come sorted by ``key``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        starts = np.flatnonzero(np.diff(values)) + 1
        if rest and rest[-1].column(key)[-1].as_py() != values[0]:
            starts = np.concatenate(([0], starts))
        if not len(starts):
            rest.append(batch)
            continue
        done = [*rest, batch.slice(0, int(starts[-1]))]
        rest = [batch.slice(int(starts[-1]))]
        yield _bounded(done, key)
    if rest:
        yield _bounded(rest, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]).combine_chunks()
    values = table.column(key).to_numpy()
    return table, np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1, [len(values)]))


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, each row's lowest row reachable by them."""
    low = np.arange(len(linked))
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) of all linked nodes but the smallest ones.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  The number
    of links never grows, and no node's neighbours are gathered in one task.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    now = keep(links.filter(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = keep(smaller.union(least.select("u", "m")).distinct(), "links")


def usable_vector(column: str) -> Column:
    """True for a vector with numbers only, not all of them zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))
