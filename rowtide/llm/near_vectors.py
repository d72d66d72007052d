"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

On the unit sphere a cosine is a distance.  In each of several tables a vector's
bucket is a row of random projections, shifted and cut into steps of ``WIDTH``.
Vectors that share a bucket are compared by their exact cosines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.groups import components, lowest_linked, tiles, usable_vector, whole_groups
from rowtide.llm.tables import keep

WIDTH = 2.0
BUCKET_ROWS = 50
TILE_ROWS = 1024


def same_step(distance: float, width: float = WIDTH) -> float:
    """Chance that one random projection puts two points at ``distance`` in the same step."""
    t = width / distance
    tail = 0.5 * math.erfc(t / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_shape(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, so that unrelated vectors fill buckets of BUCKET_ROWS, and tables for ``recall``.

    ``recall`` holds for pairs exactly at ``cosine``; closer pairs are found more surely.
    """
    projections = max(1, math.ceil(math.log(max(n, 2) / BUCKET_ROWS) / -math.log(same_step(math.sqrt(2)))))
    found = same_step(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - found)))


@lru_cache(maxsize=4)
def _directions(size: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    mixers = rng.integers(1, 1 << 62, projections, dtype=np.int64) | 1
    return rng.standard_normal((size, projections * tables)), rng.random(projections * tables) * WIDTH, mixers


def unit_rows(flat: np.ndarray, size: int) -> np.ndarray:
    rows = flat.reshape(-1, size).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _buckets(vectors: DataFrame, projections: int, tables: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, tables), np.int64)
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            flat, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                at, shift, mixers = _directions(size, projections, tables)
                units = unit_rows(flat[offsets[rows][:, None] + np.arange(size)], size)
                steps = np.floor((units @ at + shift) / WIDTH).astype(np.int64).reshape(len(rows), tables, projections)
                with np.errstate(over="ignore"):
                    out[rows] = (steps * mixers).sum(axis=2) * 1_000_003 + size
            buckets = pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables, dtype=np.int32), out.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists, batch.column("copies"), buckets], ["node", "embedding", "copies", "buckets"])

    return vectors.mapInArrow(run, "node long, embedding array<float>, copies long, buckets array<long>")


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "tile"):
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        side, number = table.column("side").to_numpy(), table.column("number").to_numpy()
        vectors, buckets = (table.column(c).chunk(0) for c in ("embedding", "buckets"))
        at, flat = vectors.offsets.to_numpy(), vectors.values.to_numpy()
        tables = len(buckets[0])
        signature = buckets.flatten().to_numpy().reshape(-1, tables)
        nodes, links, roots = [], [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            units = unit_rows(flat[at[low] : at[high]], at[low + 1] - at[low])
            linked = units @ units.T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            if side[low:high].any():
                linked &= side[low:high, None] != side[None, low:high]
            # A pair counts in the first table that brings it together.
            for earlier in signature[low:high, : number[low]].T:
                linked &= earlier[:, None] != earlier[None, :]
            rows = np.flatnonzero(linked.any(axis=1))
            if len(rows):
                part = linked[np.ix_(rows, rows)]
                nodes.append(node[low + rows])
                links.append(part @ copies[low + rows])
                roots.append(node[low + rows[lowest_linked(part)]])
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, links, roots)], ["node", "links", "root"])


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Links join vectors of equal length whose cosine, in double precision, is at
    least ``cosine``.  Vectors that are NULL, zero, or hold NULL or non-finite
    numbers link with nothing.  Equal vectors are compared once and count as
    often as they occur.  ``component_id`` is the smallest key reachable by links.
    """
    ids = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("embedding"))
    ids = ids.withColumn("node", F.when(usable_vector("embedding"), F.xxhash64("embedding")))
    distinct = ids.filter("node is not null").groupBy("node", "embedding").agg(F.count("*").alias("copies"))
    distinct = keep(distinct, "vectors")
    projections, tables = table_shape(distinct.count(), cosine, recall)
    hashed = keep(_buckets(distinct, projections, tables), "vector-buckets")
    members = hashed.select("node", F.posexplode("buckets").alias("number", "bucket"))
    rows = tiles(members, ["number", "bucket"], TILE_ROWS).join(hashed, "node")
    found = rows.select("tile", "side", "number", "node", "copies", "embedding", "buckets").repartition("tile").sortWithinPartitions("tile")
    found = keep(found.mapInArrow(lambda b: _compare(b, cosine), "node long, links long, root long"), "vector-links")
    per_node = distinct.select("node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    joined = per_node.join(components(found, "node", "root"), "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    return with_smallest_id(ids.select("id", "node"), joined).select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def with_smallest_id(ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """``ids`` with their node's columns and ``component_id``, the smallest id of its component.

    A row without a node is a component of its own.
    """
    located = ids.join(nodes, "node", "left")
    smallest = located.filter("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return located.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "id"))
