"""Near-duplicate and nearest vectors against brute force."""

import math
from collections import defaultdict

import numpy as np

from rowtide.llm import near_vectors, nearest
from rowtide.llm.tables import prepare

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [None, [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, []]


def _vectors(n=700, size=8):
    """Made-up vectors: some in tight groups, some equal, some scaled copies."""
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((n, size))
    rows[100:200] = rows[0] + 0.15 * rng.standard_normal((100, size))
    rows[200:230] = rows[1]
    rows[230:240] = 3 * rows[2]
    return rows.astype(np.float32)


def _table(spark, rows):
    values = [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(10_000 + i, v, None) for i, v in enumerate(ODD)]
    return spark.createDataFrame(values, SCHEMA)


def test_links_are_exact_and_nearly_all_are_found(spark):
    prepare(spark)
    rows = _vectors()
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vectors.near_vectors(_table(spark, rows), 0.9, recall=0.98).collect()}
    assert len(got) == len(rows) + len(ODD)
    want = linked.sum(axis=1)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()
    assert all(got[i].n_links >= 29 and got[i].component_id == 1 for i in range(200, 230))
    for i in range(len(rows)):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
    for i in range(10_000, 10_000 + len(ODD)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 40)
    rows = np.tile(np.array([1.0, 2.0, 3.0, 4.0]), (150, 1)) + np.random.default_rng(1).random((150, 4)) * 0.01
    got = near_vectors.near_vectors(_table(spark, rows.astype(np.float32)), 0.9).filter("vec_id < 10000").collect()
    assert {(r.n_links, r.component_id) for r in got} == {(149, 0)}


def test_nearest_equals_brute_force(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(nearest, "CANDIDATE_VALUES", 1500)
    monkeypatch.setattr(nearest, "QUERY_VALUES", 200)
    rows = _vectors()
    table = _table(spark, rows)
    found = defaultdict(list)
    for r in nearest.nearest(table, table.filter("vec_id % 20 = 0"), 5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 700, 20))
    wide = rows.astype(np.float64)
    for q, best in found.items():
        scores = (wide[q] * wide).sum(axis=1)
        order = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [(k, i) for k, i, _ in sorted(best)] == list(enumerate(order, 1))
        assert np.allclose([s for _, _, s in sorted(best)], scores[order], rtol=1e-12)
    few = table.filter("vec_id in (0, 1, 2, 10000)")
    assert nearest.nearest(few, few, 5).count() == 6
    assert nearest.nearest(table.limit(0), table.limit(0), 5).collect() == []
