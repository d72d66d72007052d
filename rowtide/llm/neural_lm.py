"""Log-probabilities of whole texts by a log-bilinear neural model over exact word counts.

All words of the training texts are counted.  The most frequent ones are classes
of their own, the others share classes by their first letters.  From the words
before it, a small log-bilinear network gives the chances of all classes for each
word; within a class, words are as likely as their counts say.  The network is
trained in numpy by noise-contrastive estimation: every task goes through its own
texts, and after each round the tasks' networks are averaged.  Scores use the
full sum over classes, so the chances of everything that can follow add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import keep
from rowtide.llm.words import Words, word_blocks

LETTER_BITS = 7
LETTER_CLASSES = 1 << LETTER_BITS
OWN_CLASSES = 128
CLASSES = OWN_CLASSES + LETTER_CLASSES
# Stands before a text's first word; predicts and is predicted by nothing.
NOTHING = CLASSES
# The end of a text is a token too.
END = np.int64(0)

# Counts that tasks look up in memory: the most frequent word for each value of the
# highest bits of a word's number.  All other words are looked up by a join.
TABLE_BITS = 20
WAITING_WORDS = 1 << 22

CONTEXT = 4
SIZE = 16
NOISE = 32
BATCH = 2048
ROUNDS = 2
RATE = 0.1
# Tasks' networks are added up in so many groups before the driver sees them.
SUMS = 32


def word_numbers(words: Words) -> np.ndarray:
    """A number for each word: a hash of it, with one of its first two bytes in the lowest bits."""
    if not len(words):
        return np.zeros(0, np.int64)
    letters = words.hashes(words.start, np.minimum(words.start + 2, words.end)) >> np.uint64(64 - LETTER_BITS)
    return ((words.hashes() & ~np.uint64(LETTER_CLASSES - 1)) | letters).view(np.int64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers with END after each text, and the texts' bounds in them."""
    return np.insert(word_numbers(words), words.first[1:], END), words.first + np.arange(len(words.first))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all distinct tokens of the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

        for batch in batches:
            waiting += [_tokens(words)[0] for _, words in word_blocks(batch.column(0))]
            if sum(map(len, waiting)) > WAITING_WORDS:
                yield flush()
        if waiting:
            yield flush()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Totals over all counted words, and what tasks keep of them in memory."""

    n_tokens: int
    n_words: int
    words: np.ndarray  # by slot: the word found there, its count and its class
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray  # by class: tokens in all
    class_weight: np.ndarray  # by class: what the chances within it add up to, as smoothed counts

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is in the table, its count if so, and its class."""
        slot = _slot(tokens, len(self.words))
        known = self.words[slot] == tokens
        letters = (OWN_CLASSES + (tokens & (LETTER_CLASSES - 1))).astype(np.uint8)
        return known, np.where(known, self.counts[slot], 0), np.where(known, self.classes[slot], letters)


def _slot(tokens: np.ndarray, slots: int) -> np.ndarray:
    return (tokens.view(np.uint64) >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def vocabulary(counts: DataFrame, table_bits: int = TABLE_BITS) -> Vocabulary:
    """The vocabulary of all ``counts``; what reaches the driver does not grow with them."""
    letters = counts.groupBy(F.col("word").bitwiseAND(LETTER_CLASSES - 1).alias("letters")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    words_in, tokens_in = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in letters:
        words_in[OWN_CLASSES + row["letters"]], tokens_in[OWN_CLASSES + row["letters"]] = row["words"], row["n"]
    most = F.max(F.struct("n", "word")).alias("most")
    slots = counts.groupBy(F.expr(f"shiftrightunsigned(word, {64 - table_bits})").alias("slot")).agg(most).select("most.*").toArrow()
    held, n = slots.column("word").to_numpy(), slots.column("n").to_numpy()
    size = 1 << table_bits
    table = Vocabulary(int(tokens_in.sum()), int(words_in.sum()), np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(size, np.uint8), tokens_in, words_in)
    at = _slot(held, size)
    table.words[at], table.counts[at] = held, n
    table.classes[at] = OWN_CLASSES + (held & (LETTER_CLASSES - 1))
    for own, i in enumerate(np.lexsort((held, -n))[:OWN_CLASSES].tolist()):
        shared = table.classes[at[i]]
        table.classes[at[i]] = own
        for totals, amount in ((tokens_in, n[i]), (words_in, 1)):
            totals[shared] -= amount
            totals[own] += amount
    # Each shared class has room for one word never seen, like the plain counts.
    table.class_weight = tokens_in + 0.5 * words_in + 0.5 * (np.arange(CLASSES) >= OWN_CLASSES)
    return table


def _encoded(docs: DataFrame, known_words) -> DataFrame:
    """Each row's tokens as classes, the sums over words in the table, and its other words with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: Vocabulary = known_words.value
        for batch in batches:
            for row, words in word_blocks(batch.column("text")):
                tokens, bounds = _tokens(words)
                known, counts, classes = table.look_up(tokens)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                plain = np.where(known, np.log10(counts + 0.5), 0)
                within = np.where(classes >= OWN_CLASSES, plain - np.log10(np.maximum(table.class_weight, 0.5))[classes], 0)
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((tokens[rare], text[rare]))]
                fresh = np.flatnonzero(np.concatenate(([True], (np.diff(tokens[rare]) != 0) | (np.diff(text[rare]) != 0)))[: len(rare)])
                ends = np.searchsorted(text[rare[fresh]], np.arange(len(bounds))).astype(np.int32)
                n = len(bounds) - 1
                made = {
                    "n_tokens": pa.array(np.diff(bounds)),
                    "n_known": pa.array(np.bincount(text, known, n).astype(np.int64)),
                    "plain": pa.array(np.bincount(text, plain, n)),
                    "within": pa.array(np.bincount(text, within, n)),
                    "classes": pa.array([classes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary()),
                    "rare": pa.ListArray.from_arrays(ends, pa.array(tokens[rare[fresh]])),
                    "times": pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(fresh, len(rare))))),
                }
                kept = batch.select(["key", "held_out"]).slice(row, n)
                yield pa.RecordBatch.from_arrays([*kept.columns, *made.values()], [*kept.schema.names, *made])

    columns = "n_tokens long, n_known long, plain double, within double, classes binary, rare array<long>, times array<long>"
    return docs.mapInArrow(run, f"key long, held_out boolean, {columns}").withColumn("row", F.monotonically_increasing_id())


@dataclass
class Network:
    """Vectors of the words before (``seen``), of the classes to come (``next``), and a ``bias`` per class.

    ``places`` weighs the words before by their distance.
    """

    seen: np.ndarray
    places: np.ndarray
    next: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, class_tokens: np.ndarray) -> Network:
        """A network that gives every class its share of all tokens, whatever comes before."""
        share = np.append(np.log((class_tokens + 0.5) / (class_tokens + 0.5).sum()), 0)
        seen = 0.1 * np.random.default_rng(7).standard_normal((CLASSES + 1, SIZE))
        seen[NOTHING] = 0
        shapes = (seen, np.full((CONTEXT, SIZE), 1.5), np.zeros((CLASSES + 1, SIZE)), share)
        return cls(*(x.astype(np.float32) for x in shapes))

    def parts(self) -> list[np.ndarray]:
        return [self.seen, self.places, self.next, self.bias]

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Network:
        shapes = [(CLASSES + 1, SIZE), (CONTEXT, SIZE), (CLASSES + 1, SIZE), (CLASSES + 1,)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        return cls(*(x.reshape(s).astype(np.float32) for x, s in zip(np.split(flat, ends[:-1]), shapes, strict=True)))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def expected(self, vectors: np.ndarray) -> np.ndarray:
        """For each place, the vector that the words before it predict."""
        out = np.zeros_like(vectors)
        for back, weight in enumerate(self.places, 1):
            out[back:] += weight * vectors[:-back]
        return out

    def log_chances(self, tokens: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class in ``tokens`` after those before it; 0 for NOTHING."""
        weights = np.column_stack((self.next[:CLASSES], self.bias[:CLASSES])).T.copy()
        out, scores, ones = np.zeros(len(tokens)), np.empty((BATCH, CLASSES), np.float32), np.ones(CLASSES, np.float32)
        for at in range(0, len(tokens), BATCH):
            start = max(0, at - CONTEXT)
            own = tokens[at : at + BATCH]
            ahead = self.expected(self.seen[tokens[start : at + BATCH]])[at - start :]
            some = np.matmul(np.column_stack((ahead, np.ones(len(own), np.float32))), weights, out=scores[: len(own)])
            np.minimum(some, 80, out=some)
            found = some[np.arange(len(own)), np.minimum(own, CLASSES - 1)]
            out[at : at + BATCH] = np.where(own < CLASSES, found - np.log(np.exp(some, out=some) @ ones), 0)
        return out


class Trainer:
    """Noise-contrastive training: real classes are told from NOISE others, drawn by frequency.

    ``memory`` holds each weight's squared steps, by which later ones shrink.
    """

    def __init__(self, network: Network, memory: Network, class_tokens: np.ndarray, seed: int):
        self.network, self.memory, self.rng = network, memory, np.random.default_rng(seed)
        share = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
        self.reach = np.cumsum(share)
        self.offset = np.append(np.log(share * NOISE), 0).astype(np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        net, real = self.network, tokens < CLASSES
        vectors, wanted = net.seen[tokens], net.next[tokens]
        ahead = net.expected(vectors)
        noise = np.minimum(np.searchsorted(self.reach, self.rng.random(NOISE)), CLASSES - 1)
        logit = np.einsum("ij,ij->i", ahead, wanted) + net.bias[tokens] - self.offset[tokens]
        pull = np.where(real, 1 / (1 + np.exp(np.minimum(logit, 80))), 0).astype(np.float32)
        push = ahead @ net.next[noise].T + (net.bias[noise] - self.offset[noise])
        push = -real[:, None].astype(np.float32) / (1 + np.exp(np.minimum(-push, 80)))
        back = pull[:, None] * wanted + push @ net.next[noise]
        to_seen, to_places = np.zeros_like(vectors), np.zeros_like(net.places)
        for i, weight in enumerate(net.places):
            to_seen[: -i - 1] += weight * back[i + 1 :]
            to_places[i] = (vectors[: -i - 1] * back[i + 1 :]).sum(axis=0)
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(tokens[order]) != 0)))
        present = tokens[order[first]]
        steps = Network(np.zeros_like(net.seen), to_places, np.zeros_like(net.next), np.zeros_like(net.bias))
        steps.seen[present] = np.add.reduceat(to_seen[order], first)
        steps.next[present] = np.add.reduceat((pull[:, None] * ahead)[order], first)
        steps.bias[present] = np.add.reduceat(pull[order], first)
        np.add.at(steps.next, noise, push.T @ ahead)
        np.add.at(steps.bias, noise, push.sum(axis=0))
        steps.seen[NOTHING] = 0
        for weight, seen, step in zip(net.parts(), self.memory.parts(), steps.parts(), strict=True):
            step /= max(1, int(real.sum()))
            seen += step * step
            weight += RATE * step / np.sqrt(seen + 1e-10)


def _sequence(classes: list[bytes]) -> np.ndarray:
    """The classes of some texts in a row, with NOTHING before each."""
    before = np.full(CONTEXT, NOTHING, np.uint16)
    return np.concatenate([x for own in classes for x in (before, np.frombuffer(own, np.uint8))])


def train(encoded: DataFrame, class_tokens: np.ndarray) -> Network:
    """Train on all ``classes`` of ``encoded`` in ROUNDS rounds; without rows the network stays untrained."""
    network = Network.untrained(class_tokens)
    memory = Network(*(np.full_like(x, 1e-6) for x in network.parts()))
    length = len(network.flat())

    def run(batches: Iterator[pa.RecordBatch], start: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        own = Trainer(Network.from_flat(start[:length]), Network.from_flat(start[length:]), class_tokens, 1000 * task + turn)
        n = 0
        for batch in batches:
            if batch.num_rows:
                tokens = _sequence(batch.column("classes").to_pylist())
                n += len(tokens)
                for at in range(0, len(tokens), BATCH):
                    own.learn(tokens[at : at + BATCH])
        if n:
            total = n * np.concatenate((own.network.flat(), own.memory.flat())).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([task % SUMS]), pa.array([n]), pa.array([total.tobytes()])], ["part", "n", "total"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in rows.column("total"))
        return pa.table({"part": rows.column("part")[:1], "n": [sum(rows.column("n").to_pylist())], "total": [total.tobytes()]})

    schema = "part long, n long, total binary"
    for turn in range(ROUNDS):
        start = np.concatenate((network.flat(), memory.flat()))
        trained = encoded.select("classes").mapInArrow(lambda batches, s=start, t=turn: run(batches, s, t), schema)
        sums = trained.groupBy("part").applyInArrow(add, schema).collect()
        if sums:
            mean = sum(np.frombuffer(r["total"]) for r in sums) / sum(r["n"] for r in sums)
            network, memory = Network.from_flat(mean[:length]), Network.from_flat(mean[length:])
    return network


def _with_log_chances(encoded: DataFrame, network: Network) -> DataFrame:
    """``encoded`` with ``ahead``, the sum of log10 chances of each row's classes, in place of the classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column("classes").to_pylist()
            if classes:
                bounds = np.cumsum([0] + [len(c) + CONTEXT for c in classes])
                total = np.add.reduceat(network.log_chances(_sequence(classes)), bounds[:-1]) / np.log(10)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total)], [*batch.schema.names[:-1], "ahead"])

    kept = ["row", "key", "held_out", "n_tokens", "n_known", "plain", "within"]
    schema = "row long, key long, held_out boolean, n_tokens long, n_known long, plain double, within double, ahead double"
    return encoded.select(*kept, "classes").mapInArrow(run, schema)


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", table_bits: int = TABLE_BITS) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out``, and score all rows.

    Returns ``key``, ``held_out``, ``n_tokens`` (the end counts), ``n_known``
    (tokens that occur in the training texts), ``train_tokens`` (all tokens
    there), ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model).  Words are lower-cased in A-Z.  A NULL text is an
    empty one, which has only its end.  Every row is scored, keys may repeat or
    be NULL.  An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    counts = keep(count_words(rows.filter(~F.col("held_out"))), "word-counts")
    table = vocabulary(counts, table_bits)
    sent = docs.sparkSession.sparkContext.broadcast(table)
    encoded = keep(_encoded(rows, sent), "word-classes")
    sent.destroy()
    network = train(encoded.filter(~F.col("held_out")), table.class_tokens)
    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.times")
    times, found = F.col("times"), F.coalesce("n", F.lit(0))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(times * F.log10(found + 0.5)).alias("rare_plain"), F.sum(F.when(found > 0, times).otherwise(0)).alias("rare_known")
    )
    scored = _with_log_chances(encoded, network).join(looked_up, "row", "left")
    rest = F.coalesce("rare_plain", F.lit(0.0))
    all_weight = float(np.log10(table.n_tokens + 0.5 * (table.n_words + 1)))
    return scored.select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(table.n_tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + rest - F.col("n_tokens") * all_weight).alias("base_score"),
        (F.col("ahead") + F.col("within") + rest).alias("score"),
    )
