"""Documents whose sets of word shingles have a high Jaccard similarity.

Every set is put in one global order, rare shingles first.  Two similar sets
share shingles near the front: with a prefix lengthened by m - 1, at least m of
them.  Each document picks the m that its prefix makes cheapest, so that common
shingles cause few comparisons.  What remains is compared by whole sets.

The order comes from a table of fixed size, counted over all documents; a
larger corpus makes it coarser, which costs comparisons but loses no link.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.groups import components, lowest_linked, tiles, whole_groups
from rowtide.llm.near_vectors import with_smallest_id
from rowtide.llm.tables import keep
from rowtide.llm.words import shingles, word_blocks

# The table of frequencies has 2 ** TABLE_BITS one-byte levels, and the filter of documents as many bits.
TABLE_BITS = 25
SLICE_SHINGLES = 1 << 21
MATCHES = 8
# Documents that share a shingle this common in their prefixes are grouped at once, not pair by pair.
COMMON = 32
TILE_ROWS = 512


def _slices(docs: DataFrame) -> int:
    """Number of hash ranges, a power of two, so that each gets about SLICE_SHINGLES shingles."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << min(TABLE_BITS, max(4, (n_bytes // 6 // SLICE_SHINGLES).bit_length()))


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot of shingle hashes, a level that rises with the documents of its most common shingle.

    0 stands for shingles of one document at most.
    """
    slices = _slices(docs)
    shift = np.uint64(64 - slices.bit_length() + 1)
    slots = (1 << TABLE_BITS) // slices

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = np.sort(np.concatenate(waiting))
            bounds = np.searchsorted(found, np.arange(slices, dtype=np.uint64) << shift).tolist() + [len(found)]
            # Within a slice 32 more bits tell shingles apart well enough for a frequency.
            prints = ((found << np.uint64(64 - int(shift))) >> np.uint64(32)).astype("<u4")
            parts = [(i, prints[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], ["slice", "prints"])

        for batch in batches:
            for _, words in word_blocks(batch.column(1)):
                sets = [s for s in shingles(words, width) if len(s)]
                waiting += sets
                size += sum(map(len, sets))
                if size > SLICE_SHINGLES:
                    yield flush()
                    waiting.clear()
                    size = 0
        if size:
            yield flush()

    def count(part: pa.Table) -> pa.Table:
        prints = np.sort(np.frombuffer(b"".join(part.column("prints").to_pylist()), "<u4"))
        firsts = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
        counts = np.diff(np.append(firsts, len(prints)))
        levels = np.zeros(slots, np.uint8)
        common = counts > 1
        at = (prints[firsts[common]].astype(np.uint64) * np.uint64(slots)) >> np.uint64(32)
        np.maximum.at(levels, at.astype(np.int64), np.minimum(255, np.ceil(4 * np.log2(counts[common]))).astype(np.uint8))
        return pa.table({"slice": pa.array([part.column("slice")[0].as_py()], pa.int32()), "levels": [zlib.compress(levels.tobytes(), 1)]})

    parts = docs.mapInArrow(split, "slice int, prints binary").groupBy("slice").applyInArrow(count, "slice int, levels binary")
    table = np.zeros((slices, slots), np.uint8)
    for row in parts.toLocalIterator():
        table[row["slice"]] = np.frombuffer(zlib.decompress(row["levels"]), np.uint8)
    return table.ravel()


def prefix(own: np.ndarray, levels: np.ndarray, high: int, low: int = 100) -> tuple[np.ndarray, int]:
    """The shingles by which a set is looked up, and how many of them a similar set must share.

    ``high / low`` is the least similarity.  A prefix for m matches costs the
    documents its shingles lead to, plus the comparisons left: a document must
    be met m times, so at most one in m of those meetings.
    """
    level = levels[own >> np.uint64(64 - TABLE_BITS)]
    overlap = -(-len(own) * high // low)  # a similar set shares so many shingles at least
    longest = len(own) - overlap + min(MATCHES, overlap)
    order = np.lexsort((own, level))[:longest]
    met = np.cumsum(np.where(level[order] > 0, np.exp2(level[order] / 4.0) - 1, 0))
    options = np.arange(1, min(MATCHES, overlap) + 1)
    meetings = met[len(own) - overlap + options - 1]
    matches = int(np.argmin(meetings + 20 * meetings / options)) + 1
    chosen = order[: len(own) - overlap + matches]
    return own[chosen[level[chosen] > 0]], matches


def _sets(docs: DataFrame, width: int, least: int, levels) -> DataFrame:
    """Per row: ``id``, ``n`` (set size), ``node`` (hash of the set), ``matches`` and ``tokens`` of its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, words in word_blocks(batch.column(1)):
                for own in shingles(words, width):
                    if len(own):
                        tokens, matches = prefix(own, levels.value, least)
                        rows.append((len(own), set_node(own), matches, tokens.view(np.int64)))
                    else:
                        rows.append((0, None, 0, np.zeros(0, np.int64)))
            ends = np.cumsum([0] + [len(r[3]) for r in rows], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate([r[3] for r in rows]))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in ((0, pa.int64()), (1, pa.int64()), (2, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, tokens], ["id", "n", "node", "matches", "tokens"])

    return docs.mapInArrow(run, "id long, n long, node long, matches int, tokens array<long>")


def set_node(own: np.ndarray) -> int:
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _candidates(sets: DataFrame, least: int) -> DataFrame:
    """Links (``a``, ``b``) that join all sets which may be similar."""
    distinct = sets.filter("size(tokens) > 0").dropDuplicates(["node"])
    entries = keep(distinct.select("node", "n", "matches", F.explode("tokens").alias("token")), "prefixes")
    lists = entries.groupBy("token").agg(F.count("*").alias("long"), F.min("node").alias("least")).filter("long > 1")
    shared = entries.join(lists, "token")
    grouped = shared.filter(F.col("long") > COMMON).select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    rare = shared.filter(F.col("long") <= COMMON).groupBy("token").agg(F.collect_list(F.struct("node", "n", "matches")).alias("x"))
    pair = F.flatten(
        F.transform("x", lambda p: F.transform(F.filter("x", lambda q: (q["node"] > p["node"]) & (100 * F.least(p["n"], q["n"]) >= least * F.greatest(p["n"], q["n"]))), lambda q: F.struct(p["node"].alias("a"), q["node"].alias("b"), F.least(p["matches"], q["matches"]).alias("needed"))))
    )
    met = rare.select(F.inline(pair)).groupBy("a", "b").agg(F.count("*").alias("met"), F.min("needed").alias("needed"))
    return met.filter("met >= needed").select("a", "b").union(grouped)


def _compare(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "tile"):
        node, side, raw = table.column("node").to_numpy(), table.column("side").to_numpy(), table.column("own")
        nodes, roots = [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            sets = [np.frombuffer(raw[i].as_py(), np.uint64) for i in range(low, high)]
            linked = similar(sets, least)
            if side[low:high].any():
                linked &= side[low:high, None] != side[None, low:high]
            rows = np.flatnonzero(linked.any(axis=1))
            if len(rows):
                nodes.append(node[low + rows])
                roots.append(node[low + rows[lowest_linked(linked[np.ix_(rows, rows)])]])
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))], ["a", "b"])


def similar(sets: list[np.ndarray], least: int) -> np.ndarray:
    """Which pairs of sets have ``100 * intersection >= least * union``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(joined := np.concatenate(sets), kind="stable")
    fresh = np.concatenate(([True], np.diff(joined[order]) > 0))
    code = np.cumsum(fresh) - 1
    shared = np.bincount(code) > 1
    column = (np.cumsum(shared) - 1)[code]
    kept = shared[code]
    owner, column = owner[order][kept], column[kept]
    common = np.zeros((len(sets), len(sets)), np.float32)
    bounds = np.searchsorted(column, np.arange(0, int(shared.sum()) + 4096, 4096))
    for at, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        present = np.zeros((len(sets), 4096 if shared.sum() > 4096 else max(1, int(shared.sum()))), np.float32)
        present[owner[a:b], column[a:b] - 4096 * at] = 1
        common += present @ present.T
    found = 100 * common.astype(np.int64) >= least * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(found, False)
    return found


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> tuple[DataFrame, Broadcast]:
    """``node`` and ``own`` (its whole set) for the rows of ``docs`` whose id is in ``wanted``.

    A bit per hashed id, in a filter of fixed size, spares other rows the work;
    a few more rows than wanted may come.  The filter is returned too, to be
    released when the rows have been used.
    """
    hashed = F.pmod(F.xxhash64("id"), F.lit(1 << TABLE_BITS))
    bits = wanted.select(hashed.alias("h")).groupBy(F.expr("h div 32").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(h % 32))")).alias("bits"))
    filled = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    for row in bits.toLocalIterator():
        filled[row["word"]] = row["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column("h").to_numpy()
            rows = np.flatnonzero((sent.value[h >> 5] >> (h & 31).astype(np.uint32)) & 1)
            sets = [s for _, words in word_blocks(batch.column("text").take(pa.array(rows))) for s in shingles(words, width) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([set_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "own"])

    return docs.select("text", hashed.alias("h")).mapInArrow(run, "node long, own binary"), sent


def similar_documents(docs: DataFrame, width: int, least: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are lower-cased in A-Z.  A document's set holds its distinct runs of
    ``width`` words, or all its words as one run if there are fewer.  Rows link
    when ``100 * intersection >= least * union``; ``component_id`` is the
    smallest key reachable by links.  Rows without words (NULL, empty) link with
    nothing.  Equal sets are handled once, however many rows share them.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(rows, width))
    sets = keep(_sets(rows, width, least, levels), "shingle-sets")
    levels.destroy()
    clusters = keep(components(_candidates(sets, least), "a", "b"), "clusters")
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("node", "cluster")
    named = members.join(sets.groupBy("node").agg(F.min("id").alias("id")), "node")
    some, wanted = _whole_sets(rows, named, width)
    whole = some.join(members.select("node"), "node").dropDuplicates(["node"])
    paired = tiles(members, ["cluster"], TILE_ROWS).join(whole, "node").select("tile", "side", "node", "own")
    links = paired.repartition("tile").sortWithinPartitions("tile").mapInArrow(lambda b: _compare(b, least), "a long, b long")
    found = components(links, "a", "b")
    wanted.destroy()
    nodes = sets.select("node").filter("node is not null").distinct().join(found, "node", "left")
    nodes = nodes.select("node", F.coalesce("component", "node").alias("component"))
    return with_smallest_id(sets.select("id", "n", "node"), nodes).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")


def one_of_each(docs: DataFrame, width: int = 5, least: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar rows: that with the smallest ``key``.

    Only texts tell copies.  Unlike rows that repeat a key all stay, and rows
    without a key are compared like others.  Rows without words stay.
    """
    number = "_row"
    while number.lower() in map(str.lower, docs.columns):
        number += "_"
    # Row numbers can change when a table is computed anew, so they are written down.
    rows = keep(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows, width, least, number, text).select(number, "component_id")
    kept = rows.select(number, F.col(key).alias("_key")).join(groups, number)
    first = F.min_by(number, F.struct(F.col("_key").isNull(), F.col("_key"), F.col(number)))
    kept = kept.groupBy(F.col("component_id").alias("_component")).agg(first.alias(number)).select(number)
    return rows.join(kept, number, "left_semi").drop(number)
