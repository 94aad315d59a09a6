"""Rank-one updates of spectra and whitening, against numpy's own eigenvalues."""

import math

import numpy as np
import pytest

from receiptlens.llm.spectra import Spectrum
from receiptlens.llm.whitening import fit_whitening, whiten


def vectors_of(kind: str) -> np.ndarray:
    dice = np.random.default_rng(3)
    if kind == "one dimension":
        return dice.normal(size=(40, 1))
    if kind == "few directions":
        return dice.normal(size=(60, 2)) @ dice.normal(size=(2, 7))
    if kind == "two vectors":
        return np.tile(dice.normal(size=(2, 5)), (20, 1))
    if kind == "far from zero":
        return np.floor(dice.normal(size=(200, 6)) * 9) + 1e6
    if kind == "equal variances":
        return np.concatenate([np.eye(6), -np.eye(6)])
    return dice.normal(size=(300, 24)) * np.linspace(1, 5, 24)


KINDS = ["one dimension", "few directions", "two vectors", "far from zero", "equal variances", "plain"]


@pytest.mark.parametrize("kind", KINDS)
def test_spectra_grow_and_merge(kind):
    rows = vectors_of(kind)
    parts = [Spectrum(rows.shape[1]) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 2].add(row)
    parts[2].merge(parts[0])
    parts[2].merge(parts[1])
    grown = parts[2]
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    size = np.abs(scatter).max()
    assert grown.count == len(rows)
    assert np.allclose(grown.values, np.linalg.eigvalsh(scatter), atol=1e-9 * size)
    assert np.allclose(grown.vectors.T @ grown.vectors, np.eye(rows.shape[1]), atol=1e-11)
    assert np.allclose(scatter @ grown.vectors, grown.vectors * grown.values, atol=1e-9 * size)


@pytest.mark.parametrize("kind", KINDS)
def test_whitened_vectors_are_uncorrelated(spark, kind):
    rows = vectors_of(kind)
    data = spark.createDataFrame([(i, row.tolist(), "clash") for i, row in enumerate(rows)], "id long, v array<double>, whitened string")
    data = data.repartition(5)
    model = fit_whitening(data, "v", components=4)
    found = {row.id: row.whitened for row in whiten(data, model, "v").collect()}
    white = np.array([found[i] for i in range(len(rows))])
    spread = np.sort(np.linalg.eigvalsh(np.cov(rows.T, bias=True).reshape(rows.shape[1], -1)))[::-1]
    spread = spread[spread > 1e-9 * spread[0]][:4]
    assert np.allclose(model.variances, spread, rtol=1e-9)
    assert np.allclose(white.T @ white / len(rows), np.eye(len(spread)), atol=1e-9)
    assert model.identity_error < 1e-9
    assert whiten(data, model, "v").columns == ["id", "v", "whitened"]


def test_vectors_that_cannot_be_used(spark):
    # Made-up vectors with nulls, infinities and no entries; only the two plain ones count, one of them twice.
    rows = [[1.0, 2.0], [1.0, 2.0], [5.0, 2.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [], None]
    data = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    model = fit_whitening(data)
    assert model.count == 3
    assert sorted(round(row.whitened[0], 6) for row in whiten(data, model).collect()) == [-0.707107, -0.707107, 1.414214]
    nothing = fit_whitening(data.limit(0))
    assert nothing.count == 0
    assert whiten(data.limit(0), nothing).count() == 0
