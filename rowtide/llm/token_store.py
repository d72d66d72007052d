"""Documents as token ids in compressed shard files with random access.

Shards follow the order of document keys.  Each file is a wavelet matrix of all
its ids, with the keys and ends of its documents; ``open_shard`` gives access,
counting and lookup of tokens from the one file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.files import read_all, write_new
from rowtide.llm.tables import keep
from rowtide.llm.token_table import read_definition, token_table
from rowtide.llm.wavelet import WaveletMatrix, from_bytes, to_bytes

SHARD_TOKENS = 1 << 22
_SHARDS = "task int, shard int, path string, n_docs long, n_tokens long, tokens_before long"
_DOCS = "doc_id long, start long, ids binary"


def open_shard(path: str) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
    """The tokens of a shard, and ``doc_id``, ``has_id`` and ``end`` of its documents."""
    return from_bytes(read_all(path))


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode ``docs`` and write shards in ascending order of ``key``; returns the list of shards.

    A NULL text counts as empty.  ``end_id`` follows every document.  NULL keys
    come first; rows with equal keys stay next to each other.  A document is
    never cut, so a shard may exceed ``shard_tokens`` by one document.
    """
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task = token_table(definition), TaskContext.get().partitionId()
        keys: list[int | None] = []
        encoded: list[bytes] = []
        waiting = written = shard = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            about = {
                "doc_id": np.array([k or 0 for k in keys], np.int64),
                "has_id": np.array([k is not None for k in keys], np.int64),
                "end": np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64),
            }
            path = write_new(folder, ".tokens", [to_bytes(WaveletMatrix.build(ids), about)])
            row = {"task": task, "shard": shard, "path": path, "n_docs": len(keys), "n_tokens": len(ids), "tokens_before": written}
            return pa.RecordBatch.from_pylist([row], pa.schema([("task", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("tokens_before", pa.int64())]))

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), table.encode_all(batch.column(1)), strict=True):
                keys.append(k)
                encoded.append(ids + end)
                waiting += len(encoded[-1]) // 4
                if waiting >= shard_tokens:
                    yield flush()
                    written, waiting, shard = written + waiting, 0, shard + 1
                    keys.clear()
                    encoded.clear()
        if keys:
            yield flush()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return keep(ordered.mapInArrow(write, _SHARDS), "token-shards")


def shard_starts(shards: DataFrame) -> DataFrame:
    """``path`` of each shard and the number of ids in all shards before it (``start``).

    Tasks wrote ascending key ranges, so only one total per task is summed in order.
    """
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("task", before.alias("task_start"))
    return shards.join(starts, "task").select("path", (F.col("task_start") + F.col("tokens_before")).alias("start"))


def read_tokens(shards: DataFrame) -> DataFrame:
    """All documents from the shard files: ``doc_id``, ``start`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, about = open_shard(row["path"])
                raw, ends = matrix.ids().tobytes(), about["end"]
                starts = np.concatenate(([0], ends[:-1]))
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(about["doc_id"][part], mask=about["has_id"][part] == 0),
                            pa.array(starts[part] + row["start"]),
                            pa.array([raw[4 * a : 4 * b] for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    files = max(1, min(shards.count(), 100_000))
    return shard_starts(shards).repartition(files).mapInArrow(read, _DOCS)
