"""The language model: exact counts, chances that add up, and better scores on texts not learned from."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import neural_lm
from rowtide.llm.tables import prepare
from tests.llm.builders import DOCS, ODD_TEXTS, docs


def _words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _texts(n):
    """Made-up texts in two languages that share no words, with rare words in both."""
    rng = random.Random(5)
    tongues = [["%s%d" % (start, i) for i in range(2000)] for start in ("ba", "zu")]
    return [" ".join(rng.choice(tongue[: int(rng.paretovariate(0.7)) % 2000 + 1]) for _ in range(rng.randint(5, 120))) for tongue in (rng.choice(tongues) for _ in range(n))]


@pytest.mark.parametrize("table_bits", [20, 4])
def test_counts_are_exact_and_the_model_beats_them(spark, table_bits):
    prepare(spark)
    texts = [*ODD_TEXTS, *_texts(1500)]
    held = F.col("doc_id") % 5 == 1
    table = docs(spark, texts).withColumn("row", F.lit("clash")).repartition(3)
    got = neural_lm.score_texts(table, held, table_bits=table_bits).orderBy("doc_id").collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in _words(t))
    total = sum(counts.values())
    for i, (text, row) in enumerate(zip(texts, got, strict=True)):
        own = _words(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.doc_id, row.held_out, row.n_tokens, row.train_tokens) == (i, i % 5 == 1, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(base, abs=1e-6)
    unseen = [r for r in got if r.held_out and r.n_tokens < 1000]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_chances_of_all_classes_add_up():
    rng = np.random.default_rng(1)
    network = neural_lm.Network.untrained(rng.integers(0, 50, neural_lm.CLASSES).astype(float))
    network.next[:] = rng.standard_normal(network.next.shape)
    before = rng.integers(0, neural_lm.CLASSES, 6)
    total = sum(math.exp(network.log_chances(np.append(before, c).astype(np.uint16))[-1]) for c in range(neural_lm.CLASSES))
    assert total == pytest.approx(1, abs=1e-4)


def test_empty_and_unusual_tables(spark):
    prepare(spark)
    assert neural_lm.score_texts(spark.createDataFrame([], DOCS), F.lit(False)).collect() == []
    rows = neural_lm.score_texts(docs(spark, ["a b", None]).withColumn("doc_id", F.lit(None).cast("long")), F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(None, 1, 0, 0, 0.0), (None, 3, 0, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in rows)
