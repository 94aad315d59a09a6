"""Whiten embeddings: uncorrelated components of variance one, the widest first.

Each partition builds the spectrum of its vectors one rank-one update at a
time, and partitions' spectra are merged in levels. The basis that results is
then made exact: all vectors are projected on it, the covariance there is
summed over all tasks, and its eigenvectors turn the basis (Rayleigh-Ritz).
What tasks exchange depends on the vectors' length, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from receiptlens.llm.spectra import EPSILON, Spectrum
from receiptlens.llm.tables import map_rows, stored

# Spectra that one task merges.
MERGED_AT_ONCE = 16
SPECTRUM = "count long, sums array<double>, values array<double>, vectors array<double>"


class Whitening(NamedTuple):
    """What ``fit_whitening`` learnt of ``count`` vectors.

    ``components`` are unit vectors in columns, in the order of falling
    ``variances``; ``identity_error`` is the largest entry by which the whitened
    vectors' covariance differs from the identity.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: str | Column) -> Column:
    """True for a vector with at least one entry, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < inf, F.lit(False))), F.lit(False))


def _arrays(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    """The vectors of each batch as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            entries = batch.column(column).flatten().to_numpy(zero_copy_only=False)
            yield entries.reshape(batch.num_rows, -1)


def _spectrum(row: dict) -> Spectrum:
    spectrum = Spectrum(len(row["sums"]))
    spectrum.count = row["count"]
    spectrum.sums, spectrum.values = np.array(row["sums"]), np.array(row["values"])
    spectrum.vectors = np.array(row["vectors"]).reshape(spectrum.vectors.shape)
    return spectrum


def _row(spectrum: Spectrum) -> dict:
    return {
        "count": spectrum.count,
        "sums": spectrum.sums.tolist(),
        "values": spectrum.values.tolist(),
        "vectors": spectrum.vectors.ravel().tolist(),
    }


def _merge(rows: Iterator[dict]) -> Iterator[dict]:
    merged = None
    for spectrum in map(_spectrum, rows):
        if merged is None:
            merged = spectrum
        else:
            merged.merge(spectrum)
    if merged is not None:
        yield _row(merged)


def incremental_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors in the one column of ``vectors``; None without any."""
    name = vectors.columns[0]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for matrix in _arrays(batches, name):
            spectrum = spectrum or Spectrum(matrix.shape[1])
            # Copies are added at once, however many there are.
            distinct, times = np.unique(matrix, axis=0, return_counts=True)
            for vector, count in zip(distinct, times.tolist(), strict=True):
                spectrum.add(vector, count)
        if spectrum:
            yield pa.RecordBatch.from_pylist([_row(spectrum)])

    spectra = stored(vectors.mapInArrow(build, SPECTRUM), "spectra")
    while (parts := spectra.count()) > 1:
        spectra = stored(map_rows(spectra.coalesce(-(-parts // MERGED_AT_ONCE)), _merge, SPECTRUM), "spectra")
    row = spectra.first()
    return row and _spectrum(row.asDict())


def covariance(vectors: DataFrame, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors about their mean, seen from the columns of ``basis``."""
    name, size = vectors.columns[0], basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for matrix in _arrays(batches, name):
            seen = (count * matrix - sums) / count @ basis
            total += seen.T @ seen
        if total.any():
            yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "product": total.ravel()})

    sums_by_place = vectors.mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product").alias("product"))
    total = np.zeros(size * size)
    for place, product in sums_by_place.collect():
        total[place] = product
    return total.reshape(size, size) / count


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Learn the whitening of all usable vectors in ``column``; see ``usable``.

    The vectors must be of one length. Copies each count. Components without
    variance cannot be whitened and are left out, so there may be fewer than
    asked for; without any vector there are none.
    """
    fitted = vectors.filter(usable(column)).select(F.col(column).cast("array<double>").alias("vector"))
    spectrum = incremental_spectrum(fitted)
    if spectrum is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    count, sums = spectrum.count, spectrum.sums
    basis, _ = np.linalg.qr(spectrum.vectors[:, ::-1])
    variances, turn = np.linalg.eigh(covariance(fitted, count, sums, basis))
    total = float(variances.sum())
    kept = np.flatnonzero(variances > len(variances) * 64 * EPSILON * max(total, 0.0))[::-1][:components]
    found = basis @ turn[:, kept]
    # Of the two signs, the one that makes the largest entry positive.
    found *= np.sign(found[np.abs(found).argmax(0), np.arange(len(kept))])
    variances = variances[kept]
    whitened = covariance(fitted, count, sums, found / np.sqrt(variances)) if len(kept) else np.zeros((0, 0))
    error = float(np.abs(whitened - np.eye(len(kept))).max(initial=0.0))
    return Whitening(count, sums, variances, found, total, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", to: str = "whitened") -> DataFrame:
    """The rows with a usable vector, and its whitened components in ``to``, which replaces a column of that name."""
    scaled = model.components / np.sqrt(model.variances)
    count, sums = model.count, model.sums
    rest = vectors.filter(usable(column)).drop(*{to} - {column})
    kept = [name for name in rest.columns if name != to]
    schema = StructType([rest.schema[name] for name in kept]).add(to, ArrayType(DoubleType()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(batch.num_columns - 1)
            for matrix in _arrays([pa.RecordBatch.from_arrays([entries], ["vector"])], "vector"):
                found = (count * matrix - sums) / count @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*kept, to])

    given = rest.select(*kept, F.col(column).cast("array<double>").alias(to))
    return given.mapInArrow(project, schema)
