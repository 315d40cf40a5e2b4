"""Whitening against a decomposition of the whole covariance at once."""

import numpy as np
import pytest

from tunestar.llm.spectra import Spectrum
from tunestar.llm.whitening import fit_whitening, whiten

RNG = np.random.default_rng(7)


@pytest.mark.parametrize("rows", [
    np.floor(64 * RNG.normal(size=(2000, 24)) * np.linspace(0.3, 1, 24)) + 1_000_000,  # far from zero
    RNG.normal(size=(900, 12)) * np.geomspace(1, 1e-6, 12),
    np.repeat(RNG.normal(size=(1, 8)), 50, axis=0),  # no variance at all
    np.repeat(RNG.normal(size=(3, 8)), 40, axis=0),  # two directions only
    np.eye(6)[np.arange(60) % 6],  # equal eigenvalues
    RNG.normal(size=(3, 8)), RNG.normal(size=(70, 1)),
    np.hstack([RNG.normal(size=(90, 3)), np.zeros((90, 2))]),
])
def test_rank_one_updates_equal_the_whole_scatter(rows):
    total = Spectrum.of_nothing(rows.shape[1])
    for share in np.array_split(rows, 5):
        part = Spectrum.of_nothing(rows.shape[1])
        for block in np.array_split(share, 2):
            part.add_rows(block)
        total.add(part)
    centred = rows - rows.mean(axis=0)
    want = centred.T @ centred
    assert total.n == len(rows)
    np.testing.assert_allclose(total.mean, rows.mean(axis=0), atol=1e-8)
    np.testing.assert_allclose(total.vectors.T @ total.vectors, np.eye(rows.shape[1]), atol=1e-12)
    np.testing.assert_allclose((total.vectors * total.values) @ total.vectors.T, want, atol=1e-9 * max(1, np.abs(want).max()))


def test_components_and_whitened_values(spark):
    x = np.floor(64 * RNG.normal(size=(3000, 10)) @ np.diag(np.linspace(0.2, 1, 10))).astype(int) + 1_000_000
    table = spark.createDataFrame([(i, r, "old") for i, r in enumerate(x.tolist())], "vec_id long, embedding array<long>, whitened string").repartition(19)
    fit = fit_whitening(table, components=6)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    np.testing.assert_allclose(fit.variances, values[:6], rtol=1e-12)
    np.testing.assert_allclose(np.abs((fit.vectors * vectors[:, :6]).sum(axis=0)), 1, rtol=1e-12)
    assert fit.n == 3000 and abs(fit.total_variance / values.sum() - 1) < 1e-12 and fit.identity_error < 1e-10
    rows = {r.vec_id: r.whitened for r in whiten(table, fit).collect()}
    want = (x - x.mean(axis=0)) @ fit.vectors / np.sqrt(values[:6])
    np.testing.assert_allclose(np.array([rows[i] for i in range(3000)]), want, atol=1e-9)


def test_incomplete_vectors_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, []), (9, [0.0, 5.0]), (9, [0.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    fit = fit_whitening(table)
    assert fit.n == 4 and len(fit.variances) == 2
    got = whiten(table, fit).collect()
    assert len(got) == len(rows) and {r.vec_id for r in got if r.whitened is not None} == {1, 2, 9}
    np.testing.assert_allclose(np.cov(np.array([r.whitened for r in got if r.whitened]).T, bias=True), np.eye(2), atol=1e-9)
    for few in (table.limit(0), table.where("vec_id = 3"), table.where("vec_id = 8")):
        fit = fit_whitening(few)
        assert fit.n == 0 and all(not r.whitened for r in whiten(table, fit).collect())
    one = fit_whitening(table.where("vec_id = 9"))
    assert one.n == 2 and one.vectors.shape == (2, 0) and whiten(table.where("vec_id = 9"), one).first().whitened == []
