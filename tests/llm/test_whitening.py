"""Whitened vectors against numpy's own decomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from feedmart.llm.whitening import components, whiten


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [5.0, 5.0, 5.0, 5.0], [0.0, 0.0, 0.0], [9.0, 9.0, 1.0, 1.0, 0.0, 0.0], list(np.geomspace(1, 1e-12, 30)),
    list(np.random.default_rng(1).uniform(size=64))])
def test_components_equal_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    a = turn * values @ turn.T
    found, vectors = components(a)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, *values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(1, *values))


def plain(rows):
    """Distinct grid vectors, their covariance by centring first, and exact deviations."""
    grid = {i: [int(np.floor(64 * np.float64(c))) + 1_000_000 for c in v] for i, v in rows}
    fit = [list(x) for x in {tuple(x) for x in grid.values()}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    far = np.array([[(n * a - s) / n for a, s in zip(x, sums)] for x in fit])
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in grid.items()}
    return n, deviation, far.T @ far / n, {i: np.array([(n * a - s) / n for a, s in zip(x, sums)]) for i, x in grid.items()}


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    stretch = rng.normal(size=(20, 20)) * np.linspace(3, 0.2, 20)
    rows = [(i, [float(np.float32(c)) for c in rng.normal(size=20) @ stretch]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # Copies don't shape the components.
    odd = [(1, None), (2, []), (3, [1.0, None] * 10), (4, [float("nan")] * 20), (5, [float("inf")] * 20), (6, [1.0] * 19)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id bigint, embedding array<float>, n string")
    found = whiten(table).collect()
    n, deviation, covariance, far = plain(rows)
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 16 * len(rows) and {r.vec_id for r in found} >= {i for i, _ in rows[6:]}
    for r in found[:16 * 20] + found[-40:]:
        own, direction = values[-r.component], vectors[:, -r.component]
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert abs(r.whitened) == pytest.approx(abs(far[r.vec_id] @ direction / np.sqrt(own)), abs=1e-9)
        assert r.explained == pytest.approx(own / values.sum()) and 0 <= r.identity_error < 1e-9


def test_tables_without_spread_have_no_components(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).isEmpty()
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 2.0]), (1, [3.0, 2.0])], schema)).collect()
    assert [r.component for r in flat] == [1] * 3 and sorted(abs(r.whitened) for r in flat) == pytest.approx([1] * 3)
    far = whiten(spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [0.0])], schema)).collect()
    assert len(far) == 3 and all(np.isfinite(r.whitened) for r in far)
