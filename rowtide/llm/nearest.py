"""Nearest neighbours of a query set by a join of vector blocks.

Queries and candidates are packed into blocks.  Every query block meets every
candidate block; products of 8-bit codes give each inner product within a known
error, and only candidates that may be among the nearest are computed exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.groups import usable_vector
from rowtide.llm.tables import keep

CANDIDATE_VALUES = 1 << 20
QUERY_VALUES = 1 << 17
# Products of 8-bit codes over so many numbers are exact in 32-bit floats.
EXACT_WIDTH = 1024


def _blocks(vectors: DataFrame, values: int) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``values`` numbers: ``size``, ``block``, ``ids``, ``numbers``."""
    total = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    n_blocks = max(1, -(-total // values))
    item = F.collect_list(F.struct("id", "embedding"))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).cast("int"))
    packed = dealt.groupBy(F.size("embedding").alias("size"), "block").agg(item.alias("rows"))
    return packed.select("size", "block", F.col("rows.id").alias("ids"), F.flatten("rows.embedding").alias("numbers")), n_blocks


def codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes of each row and the value of one step."""
    step = np.abs(rows).max(axis=1) / 127
    return np.rint(rows / step[:, None]).astype(np.int8), step


def survivors(queries: np.ndarray, rows: np.ndarray, k: int, barred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that may belong to the ``k`` largest inner products of the query."""
    (a, a_step), (b, b_step) = codes(queries), codes(rows)
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    product *= a_step[:, None] * b_step
    a_sum, b_sum = np.abs(a.astype(np.int64)).sum(axis=1), np.abs(rows).sum(axis=1)
    error = 0.5 * ((a_step * a_sum)[:, None] * b_step + a_step[:, None] * b_sum) * (1 + 1e-9)
    low = np.where(barred, -np.inf, product - error)
    bar = np.partition(low, -k, axis=1)[:, -k] if len(b) > k else np.full(len(a), -np.inf)
    return np.nonzero((product + error >= bar[:, None]) & ~barred)


def _tile(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, query_ids = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "query_ids"))
            rows, queries = (batch.column(c)[i].values.to_numpy().astype(np.float64).reshape(-1, batch.column("size")[i].as_py()) for c in ("numbers", "query_numbers"))
            q, r = survivors(queries, rows, k, query_ids[:, None] == ids[None, :])
            score = np.concatenate([(queries[q[at : at + 65536]] * rows[r[at : at + 65536]]).sum(axis=1) for at in range(0, len(q), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[r], -score, q))
            q, r, score = q[order], r[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            best = rank < k
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q[best]]), pa.array(ids[r[best]]), pa.array(score[best])], ["query_id", "id", "score"])


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of each query from all tiles; rows come sorted by query."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("query_id", "id", "score")), strict=True))
    out: list[tuple] = []
    kind = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("id", pa.int64()), ("score", pa.float64())])

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kind.types, strict=True)], schema=kind)

    for query, found in groupby(rows, key=lambda row: row[0]):
        best = heapq.nsmallest(k, found, key=lambda row: (-row[2], row[1]))
        out += [(query, rank, row[1], row[2]) for rank, row in enumerate(best, 1)]
        if len(out) > 10_000:
            yield flush()
            out.clear()
    if out:
        yield flush()


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of each query's ``k`` largest inner products in ``vectors``.

    Rows with the query's own key are no candidates.  Ties go to the smaller
    key.  Only vectors of equal length are compared; those that are NULL, zero,
    or hold NULL or non-finite numbers, and rows without a key, take no part.
    Repeated query rows count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("embedding"))
        return rows.filter(F.col("id").isNotNull() & usable_vector("embedding"))

    rows, n_blocks = _blocks(keep(usable(vectors), "candidates"), CANDIDATE_VALUES)
    asked, _ = _blocks(keep(usable(queries).dropDuplicates(["id"]), "queries"), QUERY_VALUES)
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("numbers").alias("query_numbers"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    found = asked.join(rows, ["size", "block"]).mapInArrow(lambda b: _tile(b, k), "query_id long, id long, score double")
    merged = found.repartition("query_id").sortWithinPartitions("query_id")
    return merged.mapInArrow(lambda b: _merge(b, k), "query_id long, rank int, id long, score double").withColumnRenamed("id", key)
