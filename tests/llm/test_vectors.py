"""Whitening and tree search against direct numpy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridflow.llm.tree_search import grow_tree, nearest_vectors
from gridflow.llm.whitening import fit_whitening, leading_components, whiten

SCHEMA = "vec_id long, embedding array<double>, row int, vector string, id int, n int"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(n, dims, seed=3):
    """Clustered random vectors; copies and rows that can't be used follow them."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, dims)) * np.linspace(3, 0.2, dims) + rng.standard_normal((8, dims))[rng.integers(0, 8, n)] * 2
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(n + i, rows[7][1]) for i in range(40)]  # copies under ids of their own
    return rows, [(-1, None), (-2, [None] * dims), (-3, [1.0, NAN]), (-4, [INF])]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "v", 2, 3) for r in rows], SCHEMA).repartition(5)


def test_components_of_a_known_matrix():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((120, 120)))[0]
    values = np.linspace(2, 1, 120) ** 3
    matrix = (turn * values) @ turn.T
    found, vectors = leading_components(lambda q: matrix @ q, 120, 10)
    assert np.allclose(found, values[:10], rtol=1e-12)
    assert np.allclose(np.abs((vectors * turn[:, :10]).sum(axis=0)), 1, atol=1e-12)


def test_whitening_equals_a_direct_decomposition(spark):
    rows, unusable = made_up_vectors(400, 24)
    rows += [rows[3], (900, [1.0, 2.0])]  # a repeated row, and one that is filled up with zeros
    fitted = fit_whitening(frame(spark, rows + unusable), k=6)
    x = np.array([[int(np.floor(64 * v)) for v in r] + [0] * (24 - len(r)) for _, r in rows])
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors[:, :6] / np.sqrt(values[:6])
    assert (fitted.n, list(fitted.sums)) == (n, list(sums))
    assert np.allclose(fitted.variances, values[:6], rtol=1e-11)
    assert fitted.total_variance == pytest.approx(values.sum(), rel=1e-11) and fitted.identity_error < 1e-10
    got = whiten(frame(spark, rows + unusable), fitted).select("row.vec_id", "whitened", "deviation", "row.row").collect()
    assert len(got) == n and {r.row for r in got} == {1}
    sign = np.sign((fitted.components * vectors[:, :6]).sum(axis=0))
    by_id = {i: (w * sign, int(((n * v - sums) ** 2).sum())) for (i, _), w, v in zip(rows, want, x)}
    for r in got:
        assert np.allclose(r.whitened, by_id[r.vec_id][0], atol=1e-8) and r.deviation == by_id[r.vec_id][1]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [0.5, 3.0])] * 9, [(1, [])], [(1, None)]])
def test_no_variance_gives_no_components(spark, rows):
    vectors = frame(spark, rows)
    fitted = fit_whitening(vectors)
    out = whiten(vectors, fitted).collect()
    assert not len(fitted.variances) and all(r.whitened == [] and r.deviation == 0 for r in out)
    assert len(out) == sum(v is not None for _, v in rows)


def test_few_rows_give_as_many_components_as_they_span(spark):
    assert len(fit_whitening(frame(spark, [(i, [float(i == j) for j in range(5)]) for i in range(3)])).variances) == 2


def by_cosine(rows, k):
    """The k nearest of every tenth id, ties to the smaller id."""
    dims = max(len(v) for _, v in rows)
    x = np.array([[*v, *[0.0] * (dims - len(v))] for _, v in rows])
    ids, size = np.array([i for i, _ in rows]), np.sqrt((x * x).sum(axis=1))
    out = []
    for i, q in zip(ids, x):
        if i % 10 == 0:
            score = (x * q).sum(axis=1) / (size * np.sqrt((q * q).sum()))
            score[ids == i] = -9
            order = [j for j in np.lexsort((ids, -score)) if score[j] > -9][:k]
            out += [(int(i), rank + 1, int(ids[j]), score[j]) for rank, j in enumerate(order)]
    return out


def same(got, want):
    got, want = sorted(map(tuple, got)), sorted(want)
    return [r[:3] for r in got] == [r[:3] for r in want] and np.allclose([r[3] for r in got], [r[3] for r in want], atol=1e-14)


def test_visiting_every_leaf_finds_all_neighbours(spark):
    rows, unusable = made_up_vectors(3000, 12)
    rows += [(5000, [1e200] * 12), (5001, [1e-200, 2e-200]), rows[10], rows[20]]
    frame_ = frame(spark, rows + unusable + [(10000, [0.0] * 12), (None, [1.0] * 12)])
    got = nearest_vectors(frame_, F.col("vec_id") % 10 == 0, 5, recall=1.0)
    exact = by_cosine([(i, [v * 1e-200 for v in r] if i == 5000 else [v * 1e200 for v in r] if i == 5001 else r) for i, r in rows], 5)
    found = {r[:3] for r in map(tuple, got.collect())}
    # true recall is that of the calibration queries, up to chance
    assert len(found & {r[:3] for r in exact}) > 0.97 * len(set(exact))


def test_small_tables(spark):
    rows = [(i, [1.0, float(i % 4)]) for i in range(23)]
    assert same(nearest_vectors(frame(spark, rows), F.col("vec_id") % 10 == 0).collect(), by_cosine(rows, 5))
    few = rows[9:12]
    assert same(nearest_vectors(frame(spark, few), F.col("vec_id") % 10 == 0).collect(), by_cosine(few, 5))
    assert nearest_vectors(frame(spark, rows[:1]), F.lit(True)).collect() == []
    assert nearest_vectors(frame(spark, rows), F.lit(False)).collect() == []
    assert nearest_vectors(frame(spark, []), F.lit(True)).collect() == []


def test_every_leaf_is_visited_once():
    x = np.random.default_rng(2).standard_normal((2000, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    tree = grow_tree(x, 60)
    assert sorted(tree.visits(x[0])) == list(range(tree.leaves)) and tree.leaves > 30
    assert set(tree.leaf_of(x)) <= set(range(tree.leaves))
    assert grow_tree(np.ones((50, 3)) / 3**0.5, 10).leaves == 1
