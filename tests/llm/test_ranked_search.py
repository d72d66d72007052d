"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm import ranked_search
from rowtide.llm.tables import prepare
from tests.llm.builders import DOCS, ODD_TEXTS, docs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _expected(texts, items, top):
    counts = [_terms(t) for t in texts]
    n_docs, n_terms = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    out = []
    for item, text in items.items():
        scores = []
        for doc, own in enumerate(counts):
            m = 100 - 90 + 90 * sum(own.values()) * n_docs // n_terms
            score = 0
            for term in _terms(text):
                df = sum(term in c for c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def _texts(n):
    """Made-up texts of very unlike lengths with common and rare words, some of them copies."""
    rng = random.Random(3)
    words = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 900]))) for _ in range(n)]
    return ODD_TEXTS + texts + texts[:20] + ["the same few words"] * 15


@pytest.mark.parametrize(("block", "per_term"), [(1024, 12), (16, 2)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, block, per_term):
    prepare(spark)
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 40)
    texts = _texts(250)
    items = {i: t for i, t in enumerate([texts[30], "W1 w2, W3! unheard", "nothing of it occurs", "", None, "the same few words", texts[40][:300], "日本語のテキスト éèê"])}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    got = ranked_search.search(docs(spark, texts).withColumn("rank", F.lit("clash")).repartition(3), table.union(table.limit(2)), bits_per_term=per_term, block_docs=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(texts, items, 10)


def test_empty_tables_and_missing_keys(spark):
    prepare(spark)
    items = spark.createDataFrame([(1, "one two"), (None, "three")], "item_id long, text string")
    assert ranked_search.search(spark.createDataFrame([], DOCS), items).collect() == []
    assert ranked_search.search(docs(spark), items.limit(0)).collect() == []
    assert ranked_search.search(docs(spark, [None, "", "..."]), items).collect() == []
    table = docs(spark, ["one", "three three"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in ranked_search.search(table, items).collect()) == [(0, 1, None), (1, 1, None)]
