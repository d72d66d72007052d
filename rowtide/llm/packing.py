"""Packing tokenized documents into sequences of fixed length.

Pieces are dealt into blocks of bounded size.  Several islands evolve packings
of each block by a grouping genetic algorithm, and between epochs each island's
best packing migrates to the next island.  The best packing of a block wins.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import keep
from rowtide.llm.token_table import read_definition, token_table

BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
OFFSPRING = 6


def cut_pieces(
    docs: DataFrame, tokenizer: str, length: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces.

    A document is its ids and ``end_id``; only documents over ``length`` ids are
    cut, into pieces of ``length`` and a rest.  A NULL text counts as empty.
    """
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, width = token_table(definition), 4 * length
        for batch in batches:
            rows, starts, ids = [], [], []
            for row, own in enumerate(table.encode_all(batch.column(1))):
                all_ids = own + end
                for at in range(0, len(all_ids), width):
                    rows.append(row)
                    starts.append(at // 4)
                    ids.append(all_ids[at : at + width])
            at = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int32())),
                    pa.array((at // length).astype(np.int32)),
                    pa.array(at),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["key", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def best_fit(items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put each item into the open bin that it fills best, or into a new one.

    ``bins`` gets the items' bins; ``free`` holds the room left in every bin.
    """
    by_room: dict[int, list[int]] = {}
    for b, room in enumerate(free):
        if room:
            by_room.setdefault(room, []).append(b)
    rooms = sum(1 << room for room in by_room)
    for item, size in zip(items.tolist(), lengths[items].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms ^= 1 << room
            room -= size
        else:
            b, room = len(free), capacity - size
            free.append(0)
        free[b], bins[item] = room, b
        if room:
            if room not in by_room:
                by_room[room] = []
                rooms |= 1 << room
            by_room[room].append(b)


def _renumbered(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1].astype(np.int32)


def _fills(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(bins, weights=lengths).astype(np.int64)


def fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> float:
    """Mean squared fill: higher with fewer bins, and with full ones beside nearly empty ones."""
    fills = _fills(bins, lengths) / capacity
    return float((fills * fills).mean())


def first_packing(lengths: np.ndarray, capacity: int, rng: np.random.Generator, spread: float) -> np.ndarray:
    """Best fit with the items by falling length; ``spread`` blurs the order."""
    order = np.argsort(-lengths * (1 + spread * rng.random(len(lengths))), kind="stable")
    bins, free = np.full(len(lengths), -1, np.int32), []
    best_fit(order, lengths, bins, free, capacity)
    return bins


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``a`` with about half of the fullest bins of ``b``.

    Bins of ``a`` that hold any of their items are dissolved; what else was in
    them is put back by best fit.
    """
    fills = _fills(b, lengths)
    chosen = (fills >= np.median(fills)) & (rng.random(len(fills)) < 0.5)
    injected = chosen[b]
    hit = np.zeros(int(a.max()) + 1, bool)
    hit[a[injected]] = True
    displaced = np.flatnonzero(hit[a] & ~injected)
    child = np.where(injected, b.astype(np.int64) + len(hit), a)
    child[displaced] = -1
    kept = child >= 0
    child[kept] = _renumbered(child[kept])
    free = (capacity - _fills(child[kept], lengths[kept])).tolist() if kept.any() else []
    best_fit(displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, child, free, capacity)
    return child.astype(np.int32)


def evolve(lengths: np.ndarray, capacity: int, seed: int, guests: list[np.ndarray]) -> np.ndarray:
    """The best packing of one island after an epoch; ``guests`` are packings to start from."""
    rng, pick = np.random.default_rng(seed), random.Random(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = [*guests]
    while len(people) < POPULATION:
        people.append(first_packing(lengths, capacity, rng, 0.1 * len(people) if guests or seed else 0.0))
        if people[-1].max() + 1 <= least:
            return people[-1]
    scored = sorted(((fitness(p, lengths, capacity), i, p) for i, p in enumerate(people)), reverse=True)
    for birth in range(OFFSPRING):
        (_, _, a), (_, _, b) = sorted(pick.sample(scored, 2), reverse=True)
        child = crossover(a, b, lengths, capacity, rng)
        scored = sorted([*scored[: POPULATION - 1], (fitness(child, lengths, capacity), -birth - 1, child)], reverse=True)
        if child.max() + 1 <= least:
            return child
    return min((p for _, _, p in scored), key=lambda p: int(p.max()))


def _epoch(states: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every (block, island); ``own`` and ``guest`` are packings of the epoch before, or NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                guests = [np.array(row[k], np.int32) for k in ("own", "guest") if row[k]]
                bins = evolve(lengths, capacity, row["block"] * 1000 + row["island"] * 10 + epoch, guests)
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(lengths[order])
                first = np.concatenate(([True], np.diff(bins[order]) > 0))
                offsets = np.empty(len(bins), np.int64)
                starts = ends - lengths[order]
                offsets[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "island": row["island"], "n_bins": int(bins.max()) + 1, "bins": bins.tolist(), "offsets": offsets.tolist()}],
                    pa.schema([("block", pa.int64()), ("island", pa.int32()), ("n_bins", pa.int32()), ("bins", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64()))]),
                )

    return states.mapInArrow(run, "block long, island int, n_bins int, bins array<int>, offsets array<long>")


def pack_pieces(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """All rows of ``pieces`` with ``sequence_id`` and ``offset``, by their ``length`` (1 to ``capacity``).

    Full pieces are sequences of their own.  Rows are dealt into blocks by row
    number, so that repeated keys spread.  Existing columns named
    ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    rows = keep(pieces.drop("sequence_id", "offset"), "pieces")
    row_id = F.monotonically_increasing_id()
    full = rows.filter(F.col("length") == capacity).select("*", (-1 - row_id).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = rows.filter(F.col("length") < capacity)
    n_blocks = max(1, -(-rest.count() // block_pieces))
    item = F.struct(F.col("length").alias("by"), F.struct(*rows.columns).alias("row"))
    blocks = keep(
        rest.withColumn("_block", F.pmod(F.xxhash64(row_id), F.lit(n_blocks)))
        .groupBy(F.col("_block").alias("block"))
        .agg(F.collect_list(item).alias("items")),
        "piece-blocks",
    )
    islands = blocks.select(
        "block",
        F.transform("items", lambda x: x["by"]).alias("lengths"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
    )
    nothing = F.lit(None).cast("array<int>")
    state = islands.withColumn("own", nothing).withColumn("guest", nothing)
    spread = max(1, min(n_blocks * ISLANDS, 10_000))
    for epoch in range(EPOCHS):
        found = keep(_epoch(state.repartition(spread, "block", "island"), capacity, epoch), "packings")
        elites = found.select(
            "block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("bins").alias("guest")
        )
        state = islands.join(found.select("block", "island", F.col("bins").alias("own")), ["block", "island"]).join(
            elites, ["block", "island"]
        )
    best = found.groupBy("block").agg(F.min_by(F.struct("bins", "offsets"), F.struct("n_bins", "island")).alias("best"))
    placed = (
        blocks.join(best, "block")
        .select("block", F.explode(F.arrays_zip("items", F.col("best.bins").alias("bins"), F.col("best.offsets").alias("offsets"))).alias("x"))
        .select("x.items.row.*", (F.shiftleft("block", 32) + F.col("x.bins")).alias("sequence_id"), F.col("x.offsets").alias("offset"))
    )
    return spark.createDataFrame([], full.schema).unionByName(full).unionByName(placed)


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of ``cut_pieces`` with their ``ids``, ``sequence_id`` and ``offset``.

    Only numbers and lengths of the pieces are packed; their ids, which are as
    large as the texts, join them afterwards.
    """
    cut = cut_pieces(docs, tokenizer, length, end_id, key, text)
    pieces = keep(cut.withColumn("_number", F.monotonically_increasing_id()), "numbered-pieces")
    places = pack_pieces(pieces.select("_number", "length"), length).drop("length")
    return pieces.join(places, "_number").drop("_number")


def fill_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, from packed pieces that still carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
