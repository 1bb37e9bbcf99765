"""Whitening against the eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.llm import whitening


@pytest.mark.parametrize("size, k, kind", [(64, 16, "flat"), (300, 12, "flat"), (400, 10, "decay"), (5, 16, "flat"),
                                           (1, 1, "flat"), (40, 16, "low rank"), (64, 16, "equal")])
def test_eigenpairs_are_exact(size, k, kind):
    rng = np.random.default_rng(size)
    x = rng.standard_normal((2000, size))
    if kind == "decay":
        x *= 0.97 ** np.arange(size)
    if kind == "low rank":
        x = x[:, :6] @ rng.standard_normal((6, size))
    matrix = np.diag([5.0, *[3.0] * (size - 1)]) if kind == "equal" else x.T @ x / len(x)
    values, axes = whitening.largest_eigenpairs(lambda u: matrix @ u, size, min(k, size))
    want = np.linalg.eigvalsh(matrix)[::-1][:min(k, size, 6 if kind == "low rank" else size)]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-13 * values[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((500, 12)) * np.arange(20, 8, -1)).astype(int) + 10**9
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, x[0].tolist(), 0) for i in range(900, 1200)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [1] * 11 + [None], 0), (2003, [1, 2], 0), (None, x[1].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened int").drop("whitened").repartition(4)
    model = whitening.fit(table, 5)
    different = np.unique(x, axis=0)
    centred = different - different.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(different))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert model.n == len(different) and model.sums == different.sum(0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-12) and model.identity_error < 1e-12
    assert np.isclose(model.total, np.square(centred).sum() / len(different))
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table, model).collect()}
    assert got.keys() == {*range(500), *range(900, 1200), None}
    want = (x - different.mean(0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs([got[i] for i in range(500)]), np.abs(want), atol=1e-8) and got[900] == got[0]


def test_tables_without_axes(spark):
    odd = spark.createDataFrame([(1, [float("nan"), 1.0]), (2, [float("inf"), 1.0]), (3, None)], "vec_id long, vector array<double>")
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, vector array<double>")
    assert whitening.fit(odd).n == 0 and whitening.whiten(odd, whitening.fit(odd)).count() == 0
    model = whitening.fit(same)
    assert model.n == 1 and not len(model.variances)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], []]
