"""The Merkle tree against a plain recursive one, and its proofs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rowtide.llm import merkle
from rowtide.llm.tables import prepare
from tests.llm.builders import DOCS, ODD_TEXTS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    texts = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return _hash(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def _climb(nodes):
    """Root of some nodes, and the siblings on the way up from each of them."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = _climb([_hash(*run) for run in runs])
    return root, [["".join(run[:i] + run[i + 1 :])] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    climbed = [_climb([_leaf(r) for r in groups[x]]) for x in langs]
    root, above = _climb([subroot for subroot, _ in climbed])
    return sorted(
        (_leaf(row), subroot, root, "".join(way + up))
        for lang, (subroot, ways), up in zip(langs, climbed, above, strict=True)
        for row, way in zip(groups[lang], ways, strict=True)
    )


def _rows(langs, n):
    """Made-up rows: ``n`` in the first language, few in the others; a missing key and repeated rows."""
    rows = [(i * 7 % n, f"Text {i}", langs[0], None if i % 5 else "s", i) for i in range(n)]
    rows += [(1000 + i, t, x, "s", None) for x in langs[1:] for i, t in enumerate(ODD_TEXTS[: 1 + 3 * len(x or "")])]
    return [*rows, (None, None, langs[0], None, None), rows[0], rows[0]]


@pytest.mark.parametrize(("langs", "n"), [(["en", None, "", "é", "zz"], 530), (["en"], 1), (["en"], 62), ([str(i) for i in range(70)], 9)])
def test_tree_equals_a_recursive_one(spark, langs, n):
    prepare(spark)
    rows = _rows(langs, n)
    docs = spark.createDataFrame(rows, DOCS).withColumn("place", F.lit("clash")).repartition(5)
    proved = merkle.prove(docs, FIELDS, extra=["place"])
    assert proved.columns == ["doc_id", "leaf", "subroot", "root", "proof", "place"]
    checked = proved.select("leaf", "subroot", "root", merkle.siblings_text("proof"), merkle.folded("leaf", "proof").alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in checked) == _expected(rows)
    assert all(r.folded == r.root for r in checked)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    prepare(spark)
    proved = merkle.prove(spark.createDataFrame(_rows(["en", "fr"], 20), DOCS), FIELDS)
    assert proved.filter(merkle.folded(merkle.digest(F.concat("leaf", F.lit("x"))), "proof") == F.col("root")).count() == 0


def test_an_empty_table_has_no_rows(spark):
    prepare(spark)
    assert merkle.prove(spark.createDataFrame([], DOCS), FIELDS).collect() == []
