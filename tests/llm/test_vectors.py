"""Whitening and search of embeddings against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import vector_search
from retailstar.llm.vector_search import search
from retailstar.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"
ODD = [(1000, None), (1001, [0.5, None, 1.0]), (1002, [float("nan"), 0.0, 1.0]), (1003, [float("inf"), 0.0, 1.0])]


def table(spark, vectors):
    """Vectors with others that take no part, and columns whose names clash with the operators' own."""
    rows = [(i, [float(c) for c in v], "a", 1) for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in ODD]
    return spark.createDataFrame(rows, SCHEMA)


def whole(vectors):
    return np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64)


@pytest.mark.parametrize("values", [
    [5 + 2e-7, 5 + 1e-7, 5, 5, 3, 1], np.linspace(900, 1126, 40), np.ones(5), [2, 0, 0], [0, 0]])
def test_eigenvectors_of_clustered_values(values):
    values = np.sort(np.array(values, float))[::-1]
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(len(values)) - 0.5 * q.T @ q)
    found, axes = eigenvectors((q * values) @ q.T)
    assert np.abs(found - values).max() < 1e-12 * max(values[0], 1)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-15
    single = [i for i in range(len(values)) if np.sum(np.abs(values - values[i]) < 1e-9) == 1]
    assert all(abs(abs(q[:, i] @ axes[:, i]) - 1) < 1e-15 for i in single)


def test_whitening_counts_copies_once(spark):
    random = np.random.default_rng(1)
    vectors = np.concatenate([random.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 40, np.tile(np.full(6, 41.0), (200, 1))])
    got = whiten(table(spark, vectors)).toPandas()
    x = whole(vectors)
    fit = np.unique(x, axis=0)
    total, n = fit.sum(axis=0), len(fit)
    value, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    found = got.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    signs = np.sign((found * white).sum(axis=0))
    assert found.shape == (500, 4) and np.abs(found * signs - white).max() < 1e-9
    first = got[got.component == 1].set_index("vec_id").sort_index()
    assert set(got.n) == {n} and [int(d) for d in first.deviation] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and np.allclose(got.explained[:4], value[::-1][:4] / value.sum())


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [[1, 2, 3]] * 5)).count() == 0
    flat = whiten(table(spark, [[i, 2 * i, 0] for i in range(5)])).toPandas()  # a single direction
    assert set(flat.component) == {1} and len(flat) == 5
    large = whiten(table(spark, [[1e9, 0], [0, 1e9], [3, 4]])).toPandas()  # squares beyond a long
    x = whole([[1e9, 0], [0, 1e9], [3, 4]]).astype(object)
    assert sorted(int(d) for d in large[large.component == 1].deviation) == sorted(((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist())


def expected(vectors, queries, k):
    x, rows = whole(vectors), set()
    for q in queries:
        score = x @ x[q]
        others = [i for i in np.lexsort([np.arange(len(x)), -score]) if i != q][:k]
        rows |= {(q, place + 1, int(i), int(score[i])) for place, i in enumerate(others)}
    return rows


@pytest.mark.parametrize("block, annulus", [(8192, 1024), (40, 7)])
def test_search_equals_all_pairs(spark, monkeypatch, block, annulus):
    for name, size in (("BLOCK", block), ("ANNULUS", annulus), ("AT_ONCE", 5), ("GROUP", 20)):
        monkeypatch.setattr(vector_search, name, size)
    random = np.random.default_rng(2)
    near = random.normal(size=(12, 8))[random.integers(0, 12, 500)] + random.normal(size=(500, 8)) * 0.05
    vectors = np.concatenate([near, np.tile(near[0], (250, 1)), random.normal(size=(50, 8)) * 30])  # groups, copies and large ones
    got = search(table(spark, vectors), F.col("vec_id") % 7 == 0)
    assert set(map(tuple, got.collect())) == expected(vectors, range(0, 800, 7), 5)


def test_annuli_out_of_reach_are_skipped(monkeypatch):
    """A far group is never compared with a query that has enough near ones."""
    random = np.random.default_rng(3)
    pivots = np.array([[1000, 0], [0, 1000]])
    x = pivots[np.repeat([0, 1], 300)] + random.integers(-9, 9, (600, 2))
    far = np.linalg.norm(x - pivots[np.repeat([0, 1], 300)], axis=1)
    order = np.lexsort([far, np.repeat([0, 1], 300)])
    compared, real = [], vector_search.inner_products
    monkeypatch.setattr(vector_search, "inner_products", lambda a, b: compared.append(len(b)) or real(a, b))
    key = np.stack([np.repeat([0.0, 1.0], 300), far[order]])
    query, id, score = vector_search.expand(np.array([[1000, 0]]), np.array([-1]), np.array([-(1 << 62)]), x[order], np.arange(600), key, pivots, 5)
    assert compared == [300] and sorted(score)[::-1] == sorted(x @ [1000, 0])[::-1][:5]


def test_search_with_few_rows(spark):
    assert search(table(spark, []), F.lit(True)).count() == 0
    assert search(table(spark, [[1, 2]]), F.lit(True)).count() == 0
    assert search(table(spark, [[1, 2], [3]]), F.lit(None).cast("boolean")).count() == 0
    short = search(table(spark, [[1, 2], [3], [0, 1]]), F.col("vec_id") == 0).collect()  # [3] counts as [3, 0]
    assert [tuple(r) for r in short] == [(0, 1, 1, 3 << 16), (0, 2, 2, 2 << 16)]
