"""Quality and toxicity: learning, held-out accuracy, spans and odd rows.

The toxic words and the texts here are made up for the tests.
"""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm import quality, toxicity
from rowtide.llm.labelled import held_out, rank_quality
from rowtide.llm.queries import quality_scores, toxicity_scores
from rowtide.llm.tables import load, prepare
from tests.conftest import data_dir
from tests.llm.builders import ODD_TEXTS, docs


def _labelled_texts(n=600):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioutnsrl") for _ in range(rng.randint(2, 7)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 200))]
        labels.append(int(i % 6 == 0))
        if labels[-1]:
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(["Grobbish!", "zarkwit", "zarkling", "zarkful,"])
        texts.append(" ".join(words))
    return texts, np.array(labels)


def test_chain_tags_toxic_words():
    texts, labels = _labelled_texts()
    chain = toxicity.fit(texts[:400], labels[:400])
    made = toxicity.tag(chain, pa.array([*texts[400:], None, "", "all fine, é (Zarkful) here"], pa.string()))
    scores = made["toxic_score"].to_numpy()
    assert ((scores[:200] >= 0.7) == labels[400:]).all()
    assert scores[200:202].tolist() == [0, 0]
    (span,) = made["toxic_spans"][202].as_py()
    assert "all fine, é (Zarkful) here".encode()[span["start"] : span["end"]] == b"(Zarkful)"


def test_only_copies_are_left_out_of_learning():
    texts, _ = _labelled_texts(60)
    phrase = "one phrase that very many otherwise unrelated texts have in common with each other"
    texts = [f"{phrase} {' '.join(t.split()[:20])}" for t in texts]
    copies = [texts[0], texts[1] + " end", "so short", "so short", "", None]
    assert toxicity.without_copies(texts + copies).tolist() == [*range(60), 62, 64, 65]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    chain = toxicity.Chain(np.zeros(0, np.uint64), np.zeros(1), steps=rng.standard_normal((2, 2)))
    evidence, first = rng.standard_normal(9), np.zeros(9, bool)
    first[[0, 4]] = True
    want, total = np.zeros(9), 0.0
    for path in itertools.product((0, 1), repeat=9):
        weight = sum((e if s else -e) / 2 for e, s in zip(evidence, path, strict=True))
        weight += sum(chain.steps[path[i - 1], path[i]] for i in range(1, 9) if not first[i])
        total += np.exp(weight)
        want += np.exp(weight) * np.array(path)
    assert np.allclose(toxicity.marginals(chain, evidence, first)[0], want / total)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, len(quality.MEASURES)))
    labels = ((rows[:, 2] > 0.5) ^ (rows[:, 5] > 0.5)).astype(float)
    model = quality.fit(rows[:3000], labels[:3000])
    assert (2, 5) in model.terms
    assert rank_quality(model.scores(rows[3000:]), labels[3000:]) > 0.95
    assert 0 < quality.fit(rows[:0], labels[:0]).scores(rows[:3])[0] < 1
    assert quality.fit(rows[:10], np.ones(10)).scores(rows[:3]).min() > 0.5


def test_scores_are_right_on_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = load(spark, tables, "labels")
    for query, label, least in ((quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.94)):
        scored = query(spark, tables)
        assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
        rows = scored.filter("held_out").join(labels, "doc_id").select("score", label).collect()
        assert rank_quality(np.array([r.score for r in rows]), np.array([r[label] for r in rows])) > least


def test_odd_rows_get_scores(spark):
    prepare(spark)
    table = docs(spark).withColumn("quality_score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(8)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(table, quality.learn(table, labels)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.quality_score <= 1 for r in scored)
    tagged = toxicity.score_toxicity(table, toxicity.learn(table, labels)).collect()
    assert len(tagged) == len(ODD_TEXTS) and all(0 <= r.toxic_score < 0.5 for r in tagged)
    assert spark.range(3).select(held_out("id")).first()[0] is not None
    assert quality.learn(table.limit(0), labels.limit(0)).terms == {}


def test_pipeline_stages_keep_columns_and_drop_rows(spark):
    assert "TOKENIZER_DIR" in os.environ
    tables = data_dir("sf0.1")
    table = load(spark, tables, "documents").withColumn("score", F.lit(1))
    rows = table.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, table, tables)
        assert kept.columns == table.columns, name
        assert 0.5 * rows < kept.count() < rows, name
    odd = docs(spark).unionByName(docs(spark))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), tables).count() == 0, name
        assert stage(spark, odd, tables).count() >= 0, name
    packed = corpus_pipeline.run(spark, data_dir("sf0.01"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
