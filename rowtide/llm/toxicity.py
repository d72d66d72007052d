"""Toxic spans by a linear-chain conditional random field.

Documents are marked as toxic or not, their words are not.  Words of toxic
documents whose spelling occurs in toxic documents far beyond chance serve as
labelled tokens.  A chain over each text's words then gives every word's chance
of being toxic; the highest is the document's score, and runs of likely words
are its spans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.labelled import fit_in_task, keep_rows, labelled_sample, with_score
from rowtide.llm.words import Words, shingles, word_blocks

# A word is described by itself and by its first bytes, so that inflected forms count together.
PREFIXES = (4, 5, 6, 7, 8)
# Chance at most for a spelling that labels a token to be in toxic documents only by accident.
ACCIDENT = 1e-6
EPOCHS = 15
SPAN = 0.5
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def spellings(words: Words) -> np.ndarray:
    """Hashes of each word's spelling and of its first letters, one row per word; 0 where there is none."""
    # Punctuation around a word is no part of its spelling.
    letters = np.concatenate(([0], np.cumsum(_LETTER[words.raw])))
    place = np.append(np.flatnonzero(_LETTER[words.raw]), len(words.raw))
    count = letters[words.end] - letters[words.start]
    start = np.where(count > 0, place[letters[words.start]], words.start)
    end = np.where(count > 0, place[np.maximum(letters[words.end] - 1, 0)] + 1, words.end)
    kinds = [np.where(count > 0, words.hashes(start, end), 0)]
    for n in PREFIXES:
        kinds.append(np.where(end - start >= n, words.hashes(start, np.minimum(start + n, end)) ^ np.uint64(n), 0))
    return np.column_stack(kinds).astype(np.uint64)


@dataclass
class Chain:
    """``known`` spellings, ascending, and their weights; the log weight of each (state, next state).

    State 1 is toxic.  The last weight stands for unknown spellings and is 0.
    """

    known: np.ndarray
    weights: np.ndarray
    bias: float = -6.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def places(self, words: Words) -> np.ndarray:
        return places(self.known, spellings(words))

    def evidence(self, slots: np.ndarray) -> np.ndarray:
        """Each word's own weight, apart from its neighbours."""
        return self.bias + self.weights[slots].sum(axis=1)


def places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash is in ``known``; its length for those that are not."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    at = np.searchsorted(known, hashes)
    return np.where(known[np.minimum(at, len(known) - 1)] == hashes, at, len(known))


def _messages(factors: np.ndarray) -> np.ndarray:
    """Normalised running products ``v[i] = v[i-1] @ factors[i]`` from (1, 1), for all i at once.

    ``factors`` has the four entries of each 2 x 2 matrix as rows.  The sequence
    is cut into equal columns.  Each column's product is found for all columns
    together, then the columns' starts, then all values.
    """
    n = factors.shape[1]
    height = max(1, int(np.sqrt(n)))
    width = -(-n // height)
    padded = np.zeros((4, width * height))
    padded[[0, 3], n:] = 1
    padded[:, :n] = factors
    rows = np.ascontiguousarray(padded.reshape(4, width, height).transpose(2, 0, 1))
    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for p, q, r, s in rows:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        total = 1 / (a + b + c + d)
        a, b, c, d = a * total, b * total, c * total, d * total
    x, y = np.empty(width), np.empty(width)
    now = (0.5, 0.5)
    for i, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True)):
        x[i], y[i] = now
        u, v = now[0] * p + now[1] * r, now[0] * q + now[1] * s
        now = (u / (u + v), v / (u + v))
    out = np.empty((height, 2, width))
    for i, (p, q, r, s) in enumerate(rows):
        x, y = x * p + y * r, x * q + y * s
        total = 1 / (x + y)
        x, y = x * total, y * total
        out[i, 0], out[i, 1] = x, y
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(chain: Chain, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the expected count of each step, by forward-backward.

    ``first`` marks the first word of each text: nothing before it matters.
    """
    if not len(evidence):
        return np.zeros(0), np.zeros((2, 2))
    e = np.clip(evidence, -30, 30)
    toxic = np.exp(e / 2)
    factors = np.exp(chain.steps).reshape(4, 1) * np.stack((1 / toxic, toxic, 1 / toxic, toxic))
    factors[:, first] = np.stack((1 / toxic[first], toxic[first]))[[0, 1, 0, 1]]
    ahead = _messages(factors)
    back = np.ones_like(ahead)
    if len(e) > 1:
        back[:, :-1] = _messages(factors[[0, 2, 1, 3], :0:-1])[:, ::-1]
    joint = ahead * back
    pairs = ahead[[0, 0, 1, 1], :-1] * factors[:, 1:] * back[[0, 1, 0, 1], 1:]
    pairs = pairs / pairs.sum(axis=0)
    return joint[1] / joint.sum(axis=0), pairs[:, ~first[1:]].sum(axis=1).reshape(2, 2)


def _first_words(words: Words) -> np.ndarray:
    first = np.zeros(len(words), bool)
    first[words.first[:-1][words.first[:-1] < len(words)]] = True
    return first


def without_copies(texts: list[str]) -> np.ndarray:
    """Rows of texts that are no copy of an earlier one: copies share two thirds of their lowest shingles.

    Copies of a text would make all its words look typical of its label.  Texts
    that have only a phrase in common both stay.
    """
    sketches: dict[int, np.ndarray] = {}
    holders: dict[int, list[int]] = {}

    def alike(shared: int, a: np.ndarray, b: np.ndarray) -> bool:
        return 3 * shared >= 2 * max(len(a), len(b))

    for row, words in word_blocks(pa.array(texts, pa.string())):
        for i, own in enumerate(shingles(words, 3)):
            # The first few find likely copies; by chance unlike texts can share those, but not most of 128.
            sketch = own[:128].copy()
            shared: Counter[int] = Counter()
            for x in sketch[:6].tolist():
                shared.update(holders.get(x, ()))
            likely = (sketches[other] for other, n in shared.items() if alike(n, sketch[:6], sketches[other][:6]))
            if any(alike(len(np.intersect1d(sketch, other, assume_unique=True)), sketch, other) for other in likely):
                continue
            sketches[row + i] = sketch
            for x in sketch[:6].tolist():
                holders.setdefault(x, []).append(row + i)
    return np.array(list(sketches), np.int64)


def fit(texts: list[str], labels: np.ndarray) -> Chain:
    """Learn from whole texts and 0/1 labels; without toxic ones every score is low.

    All texts tell which spellings are typical; the chain is trained on the
    toxic ones and as many others.
    """
    rows = without_copies(texts)
    labels = labels[rows]

    def of_texts(label: int) -> Iterator[np.ndarray]:
        for row, words in word_blocks(pa.array([texts[i] for i in rows], pa.string())):
            hashes = spellings(words)
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                if labels[row + i] == label:
                    yield np.unique(hashes[a:b])

    share = max(labels.mean() if len(labels) else 0.0, 1e-6)
    known, found = np.unique(np.concatenate([np.zeros(0, np.uint64), *of_texts(1)]), return_counts=True)
    often = (found * np.log(share) < np.log(ACCIDENT)) & (known > 0)
    known, found = known[often], found[often]
    clean = np.zeros(len(known) + 1, np.int64)
    for own in of_texts(0):
        clean[places(known, own)] += 1
    sure = np.append(clean[:-1] * 20 <= found, False)
    chain = Chain(known, np.zeros(len(known) + 1))
    used = np.sort(np.concatenate((np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)[: max(100, int(labels.sum()))])))
    parts = []
    for row, words in word_blocks(pa.array([texts[i] for i in rows[used]], pa.string())):
        slots = chain.places(words)
        toxic = np.repeat(labels[used[row : row + len(words.first) - 1]].astype(bool), np.diff(words.first))
        parts.append((slots, _first_words(words), (toxic & sure[slots].any(axis=1)).astype(np.float64)))
    memory, step_memory, bias_memory = np.full(len(known) + 1, 1e-3), np.full((2, 2), 1e-3), 1e-3
    for _ in range(EPOCHS):
        for slots, first, marks in parts:
            chance, steps = marginals(chain, chain.evidence(slots), first)
            wrong = marks - chance
            weighted = np.repeat((wrong * (1 + 9 * marks))[:, None], slots.shape[1], axis=1)  # toxic words are rare
            pull = np.bincount(slots.ravel(), weighted.ravel(), len(known) + 1) - 1e-3 * chain.weights
            seen = marks.astype(int)
            real = np.bincount((2 * seen[:-1] + seen[1:])[~first[1:]], minlength=4).reshape(2, 2)
            memory += pull**2
            step_memory += (real - steps) ** 2
            bias_memory += wrong.sum() ** 2
            chain.weights += 0.5 * pull / np.sqrt(memory)
            chain.weights[-1] = 0
            chain.steps += 0.1 * (real - steps) / np.sqrt(step_memory)
            chain.bias += 0.1 * wrong.sum() / np.sqrt(bias_memory)
    return chain


def learn(docs: DataFrame, labels: DataFrame) -> Chain:
    """Fit on a bounded sample of the documents that ``labels.toxic`` marks."""
    return fit_in_task(labelled_sample(docs, labels, "toxic"), fit)


def tag(chain: Chain, texts: pa.Array) -> dict[str, pa.Array]:
    """``toxic_score`` of each text and its ``toxic_spans``: byte offsets (start, end) in UTF-8."""
    scores, spans = [], []
    for _, words in word_blocks(texts):
        chance, _ = marginals(chain, chain.evidence(chain.places(words)), _first_words(words))
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            own = chance[a:b]
            scores.append(float(own.max(initial=0.0)))
            likely = np.flatnonzero(own >= SPAN) if scores[-1] >= SPAN else []
            runs = np.split(likely, np.flatnonzero(np.diff(likely) > 1) + 1) if len(likely) else []
            at = int(words.offsets[i])
            spans.append([{"start": int(words.start[a + r[0]]) - at, "end": int(words.end[a + r[-1]]) - at} for r in runs])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return {"toxic_score": pa.array(scores, pa.float64()), "toxic_spans": pa.array(spans, kind)}


def drop_toxic(docs: DataFrame, chain: Chain, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score is below ``least``."""
    return keep_rows(docs, lambda texts: tag(chain, texts)["toxic_score"].to_numpy() < least)


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``toxic_score`` (0 for texts without words) and ``toxic_spans``."""
    return with_score(docs, lambda texts: tag(chain, texts), "toxic_score double, toxic_spans array<struct<start:int,end:int>>")
