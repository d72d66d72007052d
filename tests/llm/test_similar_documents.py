"""Document similarity against brute force over all pairs."""

import random
import re

import pytest

from rowtide.llm import shingle_join
from rowtide.llm.tables import prepare
from tests.llm.builders import DOCS, ODD_TEXTS, docs


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _components(texts, width, least):
    sets = [_set(t, width) for t in texts]
    low = list(range(len(texts)))

    def find(x):
        while low[x] != x:
            x = low[x]
        return x

    for b in range(len(texts)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= least * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                low[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def _texts():
    """Made-up texts: chains of edited copies, equal texts, shared passages, short ones."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(30))
    texts = list(ODD_TEXTS) + ["A b", "a B", "a b c", "a b d"]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(10, 150))]
        for _ in range(rng.randint(1, 12)):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words) + " " + passage)
    return texts + [passage + " " + word() for _ in range(60)]


@pytest.mark.parametrize(("width", "least", "common", "tile"), [(4, 85, 32, 512), (5, 80, 3, 7)])
def test_components_equal_brute_force(spark, monkeypatch, width, least, common, tile):
    prepare(spark)
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(shingle_join, "TILE_ROWS", tile)
    texts = _texts()
    got = shingle_join.similar_documents(docs(spark, texts), width, least)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert [(r.n_shingles, r.component_id) for r in got.orderBy("doc_id").collect()] == _components(texts, width, least)


def test_one_row_of_each_group_stays(spark):
    prepare(spark)
    table = docs(spark).unionByName(docs(spark, ["one two three four five six seven"], 11))
    kept = shingle_join.one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(ODD_TEXTS)) if i != 12]
    assert shingle_join.one_of_each(spark.createDataFrame([], DOCS)).collect() == []


def test_rows_that_repeat_or_lack_a_key_stay_unless_copied(spark):
    prepare(spark)
    texts = [f"text {i} has words {i} of its {i} own {i} and no copy" for i in range(6)]
    keys = [7, 7, 7, None, None, 3]
    rows = [(k, t, "en", "s", len(t)) for k, t in [*zip(keys, texts, strict=True), (None, texts[3]), (7, texts[0]), (7, texts[5])]]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, keys, strict=True))


def test_columns_of_any_name_come_back_as_they_were(spark):
    prepare(spark)
    table = docs(spark, ["one two three four five six"] * 2 + [None]).selectExpr("*", "'mine' AS _row", "doc_id * 2 AS component_id", "1 AS _row_")
    kept = shingle_join.one_of_each(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r._row, r.component_id) for r in kept.collect()) == [(0, "mine", 0), (2, "mine", 4)]
