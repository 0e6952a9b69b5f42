"""Whitening against exact arithmetic and a direct solver, with eigenvalues that lie close together."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from trafficlens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string, x int"


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [3, 3, 3, 1, 1], [2, 2 + 1e-12, 2 - 1e-9, 1, 1e-13], [1, 1 + 1e-7, 1 + 2e-7, 1e-7, 0], [0] * 5])
def test_refined_eigenvectors(values):
    turned = np.linalg.qr(np.random.default_rng(5).normal(size=(5, 5)))[0].astype(np.longdouble)
    a = (turned * np.array(values)) @ turned.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * max(values) + 1e-30
    assert np.abs(x.T @ x - np.eye(5)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15 * max(values) + 1e-30


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(random.normal(size=(60, 6)) * [5, 5, 3, 1, 0.5, 0.1] + 100)]
    rows += [(100 + i, rows[0][1], "x", 1) for i in range(30)] + [(None, [0.0] * 6, None, None), (7, [1.0, 2.0], None, None)]
    odd = [(201, None, None, None), (202, [None] * 6, None, None), (203, [float("nan")] * 6, None, None), (204, [float("-inf")] + [0.0] * 5, None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = whitening.whiten(table, components=3).collect()
    x = [tuple(int(np.floor(256 * np.float64(np.float32(c)))) for c in [*v, 0, 0, 0, 0][:6]) for _, v, *_ in rows]
    fit = np.array(sorted(set(x)))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 3 * len(rows) and {r.n for r in found} == {n} and found[0].identity_error < 1e-12
    for number in range(3):
        own = [r for r in found if r.component == number + 1]
        assert own[0].explained == pytest.approx(values[number] / values.sum(), rel=1e-12)
        expected = {}
        for (vec_id, *_), v in zip(rows, x):
            deviation = sum((n * a - int(s)) ** 2 for a, s in zip(v, sums))
            expected.setdefault(vec_id, []).append((deviation, float((np.array(v) - sums / n) @ axes[:, number] / np.sqrt(values[number]))))
        some = next(r for r in own if r.vec_id == 3)
        sign = np.sign(some.whitened * expected[3][0][1])
        for r in own:
            assert any(r.deviation == d and r.whitened == pytest.approx(sign * w, abs=1e-10) for d, w in expected[r.vec_id])


def test_few_directions(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(4)], "vec_id bigint, embedding array<double>")
    assert {r.component for r in whitening.whiten(table, components=3).collect()} == {1}
    assert whitening.whiten(table.limit(1), components=3).count() == 0
    assert whitening.whiten(table.limit(0), components=3).count() == 0


def test_means_are_taken_off_exactly():
    model = whitening.Whitening(3, np.array([10**17 + 1], object), 1.0, np.ones(1), np.ones((1, 1)))
    x = 10**17 // 3
    assert model.apply(np.array([[x]]))[0, 0] == float(x - Fraction(10**17 + 1, 3))
