"""Document quality by a generalised additive model with pairwise interactions.

Each text is a row of plain measures.  The model is a lookup table per measure
and per chosen pair of measures, learned by boosting shallow trees one term at a
time in turn.  Scoring adds one table entry per term, so a score can be read
term by term.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.labelled import keep_rows, labelled_sample, with_score
from rowtide.llm.words import Words, word_blocks

MEASURES = [
    "words", "word_length", "upper", "digits", "symbols", "bars", "marked_words", "shouted_words",
    "repeated_next", "distinct_words", "repeated_pairs", "lines", "repeated_lines", "stops", "top_word", "non_ascii",
]
BINS = 32
ROUNDS = 150
PAIRS = 6
PAIR_ROUNDS = 40
RATE = 0.15

_UPPER, _DIGIT, _SYMBOL, _STOP = (np.zeros(256, np.uint8) for _ in range(4))
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"]] = 1
_STOP[[ord("."), ord(","), ord("?")]] = 1


def _share_repeated(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of distinct keys and the share of the most common key; 1 and 0 without keys."""
    distinct, top = np.ones(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b > a:
            own = np.sort(keys[a:b])
            runs = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
            distinct[i], top[i] = (len(runs) - 1) / (b - a), np.diff(runs).max() / (b - a)
    return distinct, top


def _block_measures(words: Words) -> np.ndarray:
    raw, offsets, first = words.raw, words.offsets, words.first
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[bounds])

    own = words.hashes() if len(words) else np.zeros(0, np.uint64)
    last = raw[words.end - 1] if len(words) else raw[:0]
    before = raw[np.maximum(words.end - 2, words.start)] if len(words) else raw[:0]
    opening = raw[words.start] if len(words) else raw[:0]
    repeated = np.concatenate(([False], own[1:] == own[:-1])) if len(own) else np.zeros(0, bool)
    inner = np.ones(len(own), bool)
    inner[first[:-1][first[:-1] < len(own)]] = False
    pairs = own * np.uint64(3) + np.concatenate((own[1:], own[:1])) if len(own) else own
    # Lines, as hashes of their bytes.
    ends = np.unique(np.concatenate((np.flatnonzero(raw == 10) + 1, offsets[1:]))).astype(np.int64)
    ends = ends[ends > 0]
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    lines = words.hashes(starts, ends) if len(ends) else np.zeros(0, np.uint64)
    line_bounds = np.searchsorted(starts, offsets)
    distinct, top = _share_repeated(own, first)
    columns = [
        np.log1p(np.diff(first)),
        n_bytes / n_words,
        per_text(_UPPER[raw], offsets) / n_bytes,
        per_text(_DIGIT[raw], offsets) / n_bytes,
        per_text(_SYMBOL[raw], offsets) / n_bytes,
        per_text(raw == ord("|"), offsets) / n_words,
        per_text((_SYMBOL[last] & _SYMBOL[before]).astype(bool) & (words.end - words.start > 2), first) / n_words,
        per_text((_UPPER[opening] == 1) & (_UPPER[raw[np.minimum(words.start + 1, max(len(raw) - 1, 0))]] == 1), first) / n_words if len(words) else np.zeros(len(n_words)),
        per_text(repeated & inner, first) / n_words,
        distinct,
        _share_repeated(pairs, first)[0],
        np.diff(line_bounds) / n_words,
        _share_repeated(lines, line_bounds)[0],
        per_text(_STOP[raw], offsets) / n_words,
        top,
        per_text(raw > 127, offsets) / n_bytes,
    ]
    return np.column_stack(columns)


def measures(texts: pa.Array) -> np.ndarray:
    """The MEASURES of each text, in order; a NULL text is an empty one."""
    return np.concatenate([_block_measures(w) for _, w in word_blocks(texts)] or [np.zeros((0, len(MEASURES)))])


@dataclass
class AdditiveModel:
    """Bin edges of each measure, and a table per term: (measure,) or (measure, measure)."""

    edges: list[np.ndarray]
    base: float
    terms: dict[tuple[int, ...], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of measures."""
        bins, total = self.bins(rows), np.full(len(rows), self.base)
        for term, table in self.terms.items():
            total += table[tuple(bins[:, i] for i in term)]
        return 1 / (1 + np.exp(-total))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over ordered bins: each leaf's step, in every bin."""
    out = np.full(len(gradient), _step(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g * _step(g, w) + (gradient.sum() - g) * _step(gradient.sum() - g, weight.sum() - w)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > gradient.sum() * out[0] + 1e-9:
            out[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            out[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return out


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of both measures of a pair: each quarter's step, and what it gains."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))

    def quarters(x: np.ndarray) -> list[np.ndarray]:
        a, right, down, all_ = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        return [a, right - a, down - a, all_ - right - down + a]

    parts = list(zip(quarters(g), quarters(w), strict=True))
    gain = sum(p * _step(p, q) for p, q in parts)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    steps = [float(_step(p[i, j], q[i, j])) for p, q in parts]
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = steps
    return out, float(gain[i, j])


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn from measures and 0/1 labels; with one kind of label or none the score is constant."""
    n = len(rows)
    rate = (labels.sum() + 0.5) / (n + 1)
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for i in range(len(MEASURES))]
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), {})
    if labels.min(initial=1) == labels.max(initial=0) or not n:
        return model
    bins, total = model.bins(rows), np.full(n, model.base)

    def sums(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[i]) + 1 for i in term)
        flat = np.ravel_multi_index(tuple(bins[:, i] for i in term), shape)
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return flat, np.bincount(flat, labels - chance, size).reshape(shape), np.bincount(flat, chance * (1 - chance), size).reshape(shape)

    def boost(term: tuple[int, ...], tree) -> None:
        flat, gradient, weight = sums(term)
        step = RATE * tree(gradient, weight)
        model.terms[term] = model.terms.get(term, 0) + step
        total[:] += step.ravel()[flat]

    single = [(i,) for i in range(len(MEASURES)) if len(edges[i])]
    for _ in range(ROUNDS):
        for term in single:
            boost(term, _tree)
    usable = [p for p in combinations([t[0] for t in single], 2)]
    gains = {p: _cross(*sums(p)[1:])[1] for p in usable}
    for _ in range(PAIR_ROUNDS):
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            boost(pair, lambda g, w: _cross(g, w)[0])
    return model


def learn(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on a bounded sample of the documents that ``labels.quality`` marks; only its measures reach the driver."""
    sample = labelled_sample(docs, labels, "quality")
    measured = with_score(sample, lambda texts: {"measures": pa.array(measures(texts).tolist(), pa.list_(pa.float64()))}, "measures array<double>")
    rows = measured.select("measures", "label").collect()
    return fit(np.array([r.measures for r in rows]).reshape(len(rows), len(MEASURES)), np.array([r.label for r in rows], np.float64))


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is ``least`` or more."""
    return keep_rows(docs, lambda texts: model.scores(measures(texts)) >= least)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``quality_score``, the chance that a text is good; NULL and empty texts get one too."""
    return with_score(docs, lambda texts: {"quality_score": pa.array(model.scores(measures(texts)))}, "quality_score double")
