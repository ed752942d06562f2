"""Whitening against library eigenvectors and exact fractions, with odd rows."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from paymatch.llm.whitening import (
    characteristic_polynomial,
    fit_whitening,
    kth_root,
    roots_above,
    whitened_components,
)

SCHEMA = "vec_id long, embedding array<float>, whitened string, component string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)


def test_polynomial_of_known_roots(spark):
    rng = np.random.default_rng(5)
    half = rng.integers(-(10**6), 10**6, (7, 5)).astype(object)
    matrix = half @ half.T  # two eigenvalues are 0
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial[-1] == 1 and polynomial[-2] == -np.trace(matrix) and polynomial[:2] == [0, 0] and polynomial[2]
    real = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    found = [kth_root(polynomial, k, int(np.trace(matrix))) for k in range(1, 6)]
    assert np.allclose(found, real[:5], rtol=1e-9)
    assert roots_above(polynomial, -1) == 7 and roots_above(polynomial, 0) == 5


def test_whitened_vectors_equal_library_components(spark):
    rng = np.random.default_rng(1)
    values = np.float32(rng.normal(size=(500, 6)) @ np.diag([3, 2, 1, 0.5, 0.1, 0.01]))
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("-inf")]), (904, []), (905, [3000.0, 1.0]), (None, [1.0]), rows[0]]
    used = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array([np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v))) for _, v in used]))
    real, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    found = whitened_components(table(spark, rows), 3).collect()
    assert len(found) == 3 * len(used) and {r.n for r in found} == {len(used)}
    sums = [sum(map(int, c)) for c in x.T]
    exact = [sum((len(used) * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert sorted(int(r.deviation) for r in found if r.component == 1) == sorted(exact)
    got = {(r.vec_id, r.component): r for r in found}
    for c in (1, 2, 3):
        want = (x - x.mean(axis=0)) @ axes[:, -c] / np.sqrt(real[-c])
        have = np.array([got[i, c].whitened for i, _ in used])
        assert np.allclose(have, want * np.sign(have[1] * want[1]), atol=1e-6)
        assert got[0, c].explained == pytest.approx(real[-c] / real.sum(), rel=1e-6)
    assert found[0].identity_error < 1e-9


def test_equal_and_missing_directions(spark):
    square = [(k, [float(a), float(b), 1.0]) for k, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])]
    model = fit_whitening(table(spark, square))
    assert [Fraction(e) for e in model.eigenvalues] == [1024**2] * 2
    assert np.allclose(model.axes.T @ model.axes, np.eye(2)) and not model.axes[2].any()
    found = whitened_components(table(spark, square)).collect()
    assert len(found) == 8 and found[0].identity_error < 1e-12
    assert whitened_components(table(spark, square[:1] * 3)).count() == 0
    assert whitened_components(table(spark, [])).count() == 0
