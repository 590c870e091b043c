"""Whitened embeddings against the same sums in plain NumPy, and eigenvectors of matrices with close eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bowser.llm.whitening import eigenvectors, fit_whitening, on_grid, whitened, whitening_report


@pytest.mark.parametrize(
    "values",
    [np.ones(1), np.zeros(4), np.linspace(9, 1, 40), np.repeat([5, 1 + 1e-9, 1, 1e-6], 10), np.append(10 + np.arange(8) * 1e-10, np.logspace(0, -13, 30))],
    ids=["one", "nothing", "apart", "repeated", "close"],
)
def test_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    scale = max(1, values.max())
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * scale
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * scale


def _expected(rows):
    """(vec_id, exact deviation, whitened) by NumPy, for rows whose vector is complete."""
    rows = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    far = n * x - sums
    return [i for i, _ in rows], n, (far**2).sum(axis=1), far / n @ vectors / np.sqrt(values)


def test_report_equals_numpy(spark, sf_small):
    report = whitening_report(spark, sf_small).toPandas()
    table = pq.read_table(f"{sf_small}/embeddings.parquet").to_pydict()
    ids, n, deviation, expected = _expected(zip(table["vec_id"], table["embedding"]))
    assert set(report["n"]) == {n} and len(report) == 16 * len(ids) and report["identity_error"].max() < 1e-12
    assert dict(zip(report["vec_id"], report["deviation"])) == dict(zip(ids, deviation))
    found = report.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9


def test_odd_vectors(spark):
    """Incomplete vectors and those of another length go, copies count once, and no variance gives no component."""
    inf = float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [inf, 1.0]), (6, [float("nan"), 0.0]), (7, [1.0]), (None, [2.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "y") for i, v in rows], "vec_id int, x array<double>, placed string")
    grid = vectors.withColumn("x", on_grid(F.col("x")))
    model = fit_whitening(grid)
    found = whitened(grid, model).collect()
    assert model.n == 3 and len(model.eigenvalues) == 1
    assert sorted((r["vec_id"] or 0, r["placed"], round(abs(r["whitened"][0]), 6)) for r in found) == [
        (0, "y", 0.0), (1, "y", 1.224745), (1, "y", 1.224745), (2, "y", 1.224745)
    ]
    for few in (grid.limit(0), grid.where("vec_id = 1"), grid.where("vec_id = 3")):
        assert all(r["whitened"] == [] for r in whitened(few, fit_whitening(few)).collect())
