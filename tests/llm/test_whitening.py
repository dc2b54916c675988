"""Embedding whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from terravigil.llm import whitening


def _table(spark, rows):
    # The last column carries a name that the operator uses itself.
    return spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, points int").repartition(3)


def _dense(rows):
    points = np.floor(1024 * np.array([row[1] for row in rows], np.float32).astype(float)) + 100_000
    apart = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(points))
    return points, apart, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("size", [3, 40])
def test_whitening_equals_dense_eigenvectors(spark, size):
    rng = np.random.default_rng(size)
    spread = np.linspace(1, 3, size)
    good = [(i % 90, (rng.normal(size=size) * spread).tolist()) for i in range(100)]  # ids repeat
    good += good[:5]
    odd = [(200, None), (201, [None] * size), (202, [float("nan")] * size), (203, [float("inf")] + [0.0] * (size - 1)),
           (204, []), (205, [1.0] * (size + 1))]
    found = whitening.whiten(_table(spark, good + odd)).collect()
    points, apart, values, vectors = _dense(good)
    count, n = min(size, 8), len(good)
    assert len(found) == n * count and {row.n for row in found} == {n}
    want = apart @ vectors[:, :count] / np.sqrt(values[:count])
    for component in range(count):
        own = [row for row in found if row.component == component + 1]
        assert sorted(row.vec_id for row in own) == sorted(row[0] for row in good)
        got = sorted((row.vec_id, row.deviation, row.whitened) for row in own)
        deviation = ((n * points - points.sum(axis=0))**2).sum(axis=1).astype(int).tolist()
        ways = [sorted(zip([row[0] for row in good], deviation, sign * want[:, component])) for sign in (1, -1)]
        assert any(np.allclose(np.array(got, float), np.array(way, float), rtol=1e-12, atol=1e-9) for way in ways)
        assert own[0].explained == pytest.approx(values[component] / values.sum(), rel=1e-12)
    assert 0 <= found[0].identity_error < 1e-9


def test_vectors_that_hardly_vary(spark):
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [(1, [0.5, 0.5])] * 3)).count() == 0
    line = whitening.whiten(_table(spark, [(i, [float(i), float(i), 2.0]) for i in range(5)])).collect()
    assert {row.component for row in line} == {1} and line[0].explained == pytest.approx(1)


def test_eigenpairs_in_a_wide_space():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    matrix = turn * np.concatenate([[5, 5, 4.999, 4.9], rng.uniform(0, 4.5, 296)]) @ turn.T
    values, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, 300, 6)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
