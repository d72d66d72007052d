"""Ranked word search over all documents by bit-sliced Bloom signatures.

Documents are put in blocks.  A block is a matrix of bits with a row per bit
position (a slice) and a column per document.  A word sets a few positions in its
document's column, and more where it occurs often, so the slices of a word tell,
for all documents of a block at once, how often it may occur in each; they may say
too much but never too little.  Weighted sums of slices thus bound every
document's score from above.  Documents whose bound is below the scores already
found are out; all others are scored exactly from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import keep
from rowtide.llm.words import Words, mixed, word_blocks

# Letters, digits and all characters beyond ASCII make up a term.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

BLOCK_DOCS = 1024
# Bits of a block's matrix; long documents, which need more slices, stand in blocks of fewer.
BLOCK_BITS = 1 << 25
# Documents that wait to be put in blocks with others of about their length.
WAITING_TERMS = 1 << 22
BITS_PER_TERM = 12
HASHES = 4
# Counts of a term in a document from which it sets further bits.
STEPS = np.array([1, 2, 3, 4, 6, 8, 12, 16])
# Distinct terms of the items that are searched in one go.
ITEM_TERMS = 1 << 15

_INDEX = "keys array<long>, lengths array<long>, n_docs long, n_terms long, width long, slices binary"


def _positions(terms: np.ndarray, step: int | np.ndarray, width: int) -> np.ndarray:
    """The slices, one row per hash function, for terms that occur STEPS[step] times or more."""
    seeds = terms + np.asarray(step, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = [mixed(seeds + np.uint64(i + 1)) >> np.uint64(32) for i in range(HASHES)]
    return ((np.stack(hashed) * np.uint64(width)) >> np.uint64(32)).astype(np.int64)


def _counted(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct terms, as hashes, and how often they occur."""
    own = words.hashes() if len(words) else np.zeros(0, np.uint64)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(own[low:high], return_counts=True)


def _block(keys: list, docs: list[tuple[np.ndarray, np.ndarray]], width: int) -> pa.RecordBatch:
    bits = np.zeros((width, -(-len(docs) // 8) * 8), bool)
    for column, (terms, counts) in enumerate(docs):
        for step, least in enumerate(STEPS.tolist()):
            often = terms[counts >= least]
            if not len(often):
                break
            bits[_positions(often, step, width), column] = True
    lengths = [int(c.sum()) for _, c in docs]
    row = {
        "keys": keys, "lengths": lengths, "n_docs": sum(n > 0 for n in lengths), "n_terms": sum(lengths),
        "width": width, "slices": np.packbits(bits, axis=1).tobytes(),
    }
    names = ["keys", "lengths", "n_docs", "n_terms", "width", "slices"]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(names, kinds, strict=True))))


def _width(docs: list[tuple[np.ndarray, np.ndarray]], per_term: int) -> int:
    """Slices for a block: in proportion to the most terms of a document, with repeats on each step."""
    most = max(int((c[:, None] >= STEPS).sum()) if len(c) else 0 for _, c in docs)
    return min(BLOCK_BITS // 8, max(64, per_term * most))


def _blocks(keys: list, docs: list[tuple[np.ndarray, np.ndarray]], per_term: int, most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of about equal length, so that short ones need no wide columns."""
    order = sorted(range(len(docs)), key=lambda i: len(docs[i][0]), reverse=True)
    at = 0
    while at < len(order):
        width = _width([docs[i] for i in order[at : at + 8]], per_term)
        some = order[at : at + max(8, min(most, BLOCK_BITS // width // 8 * 8))]
        yield _block([keys[i] for i in some], [docs[i] for i in some], _width([docs[i] for i in some], per_term))
        at += len(some)


def signatures(
    docs: DataFrame, key: str = "doc_id", text: str = "text", bits_per_term: int = BITS_PER_TERM, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """The index of ``docs``: a row per block with its keys, lengths in terms, and slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, waiting, size = [], [], 0
        for batch in batches:
            keys += batch.column(0).to_pylist()
            for _, words in word_blocks(batch.column(1), IN_TERM):
                waiting += _counted(words)
                size += len(words)
            if size > WAITING_TERMS:
                yield from _blocks(keys, waiting, bits_per_term, block_docs)
                keys, waiting, size = [], [], 0
        yield from _blocks(keys, waiting, bits_per_term, block_docs)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, _INDEX)


@dataclass
class Items:
    """Some items: their distinct ``terms``, ascending, and for each item the places of its own."""

    ids: list
    terms: np.ndarray
    own: list[np.ndarray]
    weights: np.ndarray | None = None

    def exact(self, terms: np.ndarray, counts: np.ndarray, norm: int, wanted: list[int]) -> list[int]:
        """Scores of one document for the ``wanted`` items."""
        found = np.zeros(len(self.terms), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        same = self.terms[at] == terms
        found[at[same]] = counts[same]
        shares = self.weights * term_share(found, norm)
        return [int(shares[self.own[i]].sum()) for i in wanted]


def term_share(count, norm):
    """What ``count`` occurrences add to a score per unit of weight, in a document of length ``norm``."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def length_norm(length, n_docs: int, n_terms: int):
    """A document's length against the mean: 100 for a document of mean length, 10 for an empty one."""
    return 100 - 90 + 90 * length * n_docs // n_terms


def term_weight(holders: int, n_docs: int) -> int:
    """Weight of a term that ``holders`` of all documents with terms hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def _item_groups(items: DataFrame, key: str, text: str) -> Iterator[Items]:
    """The items with their terms, ITEM_TERMS at a time; rows that share a key are one item."""
    ids, own, size = [], [], 0
    for row in items.select(F.col(key).alias("id"), F.col(text).alias("text")).orderBy("id").toLocalIterator():
        parts = [terms for _, words in word_blocks(pa.array([row["text"]], pa.string()), IN_TERM) for terms, _ in _counted(words)]
        if ids and ids[-1] == row["id"]:
            own[-1] = np.union1d(own[-1], parts[0])
            continue
        if size > ITEM_TERMS:
            yield _grouped(ids, own)
            ids, own, size = [], [], 0
        ids.append(row["id"])
        own.append(parts[0])
        size += len(parts[0])
    if ids:
        yield _grouped(ids, own)


def _grouped(ids: list, own: list[np.ndarray]) -> Items:
    terms = np.unique(np.concatenate(own))
    return Items(ids, terms, [np.searchsorted(terms, o) for o in own])


def holders(docs: DataFrame, terms: np.ndarray, text: str = "text") -> np.ndarray:
    """In how many of all documents each of ``terms`` (ascending hashes) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, words in word_blocks(batch.column(0), IN_TERM):
                if len(words):
                    hashes = words.hashes()
                    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    known = np.flatnonzero(terms[at] == hashes)
                    doc = np.searchsorted(words.first, known, "right")
                    total += np.bincount(np.unique(doc * len(terms) + at[known]) % len(terms), minlength=len(terms))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    found = np.zeros(len(terms), np.int64)
    for row in docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row["term"]] = row["n"]
    return found


def _bounds(row: dict, items: Items, n_docs: int, n_terms: int) -> np.ndarray:
    """An upper bound of every item's score (rows) in every document (columns) of a block."""
    lengths = np.array(row["lengths"], np.int64)
    norm = length_norm(lengths, n_docs, n_terms)
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
    total = np.zeros((len(items.own), len(lengths)), np.int64)
    below = np.zeros(len(lengths), np.int64)
    most = np.append(STEPS[1:] - 1, np.iinfo(np.int32).max)
    for step in range(len(STEPS)):
        # A term on this step occurs ``most[step]`` times at most, and never more often than there are terms.
        share = term_share(np.minimum(most[step], np.maximum(lengths, 1)), norm)
        packed = np.bitwise_and.reduce(slices[_positions(items.terms, step, row["width"])], axis=0)
        some = packed.any(axis=1) & (items.weights > 0)
        if not some.any():
            break
        place = np.cumsum(some) - 1
        bits = np.unpackbits(packed[some], axis=1, count=len(lengths))
        for i, own in enumerate(items.own):
            own = own[some[own]]
            if len(own):
                total[i] += (items.weights[own].astype(np.float64) @ bits[place[own]]).astype(np.int64) * (share - below)
        below = share
    return total


def _best_bounds(index: DataFrame, items: Items, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Per task and item, the ``top`` documents with the highest bounds: ``item``, ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(items.own), 0), np.int64)
        keys = np.zeros((len(items.own), 0), object)
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.hstack((best, _bounds(row, items, n_docs, n_terms)))
                names = np.hstack((keys, np.broadcast_to(np.array(row["keys"], object), (len(items.own), len(row["keys"])))))
                order = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                best, keys = np.take_along_axis(bounds, order, 1), np.take_along_axis(names, order, 1)
        at, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(keys[at, place].tolist(), pa.int64()), pa.array(best[at, place])], ["item", "key", "bound"])

    found = index.mapInArrow(run, "item int, key long, bound long")
    first = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "key"))
    return found.withColumn("place", first).filter(F.col("place") <= top).select("item", "key")


def _not_excluded(index: DataFrame, items: Items, n_docs: int, n_terms: int, least: np.ndarray) -> DataFrame:
    """All pairs ``item``, ``key`` whose bound reaches the item's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, column = np.nonzero(_bounds(row, items, n_docs, n_terms) >= least[:, None])
                keys = np.array(row["keys"], object)[column].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(keys, pa.int64())], ["item", "key"])

    return index.mapInArrow(run, "item int, key long")


def _scored(docs: DataFrame, pairs: DataFrame, items: Items, n_docs: int, n_terms: int) -> DataFrame:
    """Exact scores above 0 of the documents in ``pairs``, from their texts: ``item``, ``key``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int | None, int]] = []
            keys, wanted = batch.column("key").to_pylist(), batch.column("items").to_pylist()
            for row, words in word_blocks(batch.column("text"), IN_TERM):
                for i, (terms, counts) in enumerate(_counted(words), row):
                    norm = length_norm(int(counts.sum()), n_docs, n_terms)
                    out += [(item, keys[i], s) for item, s in zip(wanted[i], items.exact(terms, counts, norm, wanted[i]), strict=True) if s]
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["item", "key", "score"])

    # Rows that repeat a key are all scored, each from its own text.
    per_key = keep(pairs.groupBy(F.xxhash64("key").alias("hashed")).agg(F.collect_set("item").alias("items")), "search-candidates")
    return docs.withColumn("hashed", F.xxhash64("key")).join(per_key, "hashed").select("key", "text", "items").mapInArrow(run, "item int, key long, score long")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return scored.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    bits_per_term: int = BITS_PER_TERM,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score`` of each item's ``top`` documents, best first.

    An item's score in a document adds up its distinct terms, weighted by their
    rarity and damped by the document's length.  Only scores above 0 are
    returned; equal ones are ranked by ``key``.  NULL and empty texts match
    nothing.  Rows of ``items`` that share a key are one item.  Rows of ``docs``
    that repeat a key are ranked each by its own text.  Without documents or
    items there are no rows.  ``bits_per_term`` and ``block_docs`` shape the
    signatures: narrow ones let more documents through to exact scoring.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    index = keep(signatures(rows, "key", "text", bits_per_term, block_docs), "signatures")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    id_type = items.schema[item].dataType.simpleString()
    found = spark.createDataFrame([], f"id {id_type}, rank int, key long, score long")
    for group in _item_groups(items, item, item_text) if n_terms else ():
        if not len(group.terms):
            continue
        group.weights = np.array([term_weight(n, n_docs) for n in holders(rows, group.terms).tolist()], np.int64)
        likely = _scored(rows, _best_bounds(index, group, n_docs, n_terms, top), group, n_docs, n_terms)
        least = np.ones(len(group.ids), np.int64)
        for row in _ranked(likely, top).filter(F.col("rank") == top).collect():
            least[row["item"]] = row["score"]
        best = _ranked(_scored(rows, _not_excluded(index, group, n_docs, n_terms, least), group, n_docs, n_terms), top)
        names = spark.createDataFrame(list(enumerate(group.ids)), f"item int, id {id_type}")
        found = found.unionByName(keep(best.join(names, "item").select("id", "rank", "key", "score"), "ranked"))
    return found.select(F.col("id").alias(item), "rank", F.col("key").alias(key), "score")
