"""Whitening of embedding vectors by an eigendecomposition that grows with the rows.

Every task keeps the spectrum of its own rows by centred rank-one updates. Spectra are then
merged in groups, again by rank-one updates, until one is left. A last pass over all rows
projects the covariance onto those directions and turns them into its eigenvectors (Rayleigh-Ritz),
which removes what rounding the updates gathered. Only vectors and matrices of the embeddings'
width ever reach one task or the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tunestar.llm.spectra import Spectrum
from tunestar.session import checkpoint_dir

COMPONENTS = 32
SLICE_ROWS = 16_384
_GROUP = 16
_SPECTRUM = "part int, n long, mean array<double>, eigenvalues array<double>, vectors array<double>"


@dataclass
class Whitening:
    """Centre, unit eigenvectors (columns) and eigenvalues of the covariance, largest first."""

    origin: np.ndarray  # the centre, rounded, so that subtracting it from whole numbers is exact
    rest: np.ndarray  # what is left of the centre
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    n: int
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.origin) - self.rest

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.vectors / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on the arrays of numbers in ``column``; the covariance has divisor n.

    Arrays that are null or hold a null, NaN or infinity are left out, as are those whose length
    is not the most common one (the longest of several). Directions without variance have no
    component, so there may be fewer than ``components``, and none for an empty table.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(column).cast("array<double>").alias("v"))
    lengths = rows.where("v is not null").groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    spectra = rows.mapInArrow(lambda batches: _task_spectrum(batches, width), _SPECTRUM).withColumn(
        "part", F.spark_partition_id()).checkpoint(eager=True)
    while spectra.count() > 1:
        spectra = spectra.withColumn("part", F.expr(f"cast(part div {_GROUP} as int)")).groupBy("part").applyInPandas(
            _merged, _SPECTRUM).checkpoint(eager=True)
    last = spectra.first()
    if last is None:
        return Whitening(np.zeros(width), np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0, 0)
    start = _spectrum(last["n"], last["mean"], last["eigenvalues"], last["vectors"])

    basis = np.linalg.qr(start.vectors)[0]
    origin = np.rint(start.mean)
    first = Whitening(origin, start.mean - origin, basis, np.ones(width), 0.0, start.n)
    sums = _summed(rows, width, lambda x: np.vstack([first.centred(x).sum(axis=0), _scatter(first.centred(x) @ basis)]), (width + 1, width))
    off = sums[0] / start.n
    shifted = off @ basis
    values, turn = np.linalg.eigh(sums[1:] / start.n - np.outer(shifted, shifted))
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 1e-13 * max(values.max(), 0)][:components]
    found = (basis @ turn)[:, order]
    found *= np.where(found[np.abs(found).argmax(axis=0), np.arange(len(order))] < 0, -1.0, 1.0)
    fit = Whitening(origin, first.rest + off, found, values[order], float(values.sum()), start.n)
    if order:
        spread = _summed(rows, width, lambda x: _scatter(fit.apply(x)), (len(order), len(order))) / fit.n
        fit.identity_error = float(np.abs(spread - np.eye(len(order))).max())
    return fit


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's place along each component in standard deviations.

    It is null where ``fit_whitening`` leaves the row out. Other columns stay; an older ``whitened`` is replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fit)
    vectors = vectors.select(*[c for c in vectors.columns if c != "whitened"], F.col(column).cast("array<double>").alias("whitened"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                x, whole = _matrix(part.columns[-1], len(shared.value.origin))
                out = shared.value.apply(x)
                ends = np.append(0, np.cumsum(whole) * out.shape[1]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()), mask=pa.array(~whole))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], part.schema.names)

    return vectors.mapInArrow(apply, StructType([*vectors.schema.fields[:-1], StructField("whitened", ArrayType(DoubleType()))]))


def _matrix(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The complete vectors of ``width`` finite numbers as rows, and which ones they are."""
    whole = pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(lists), width), False)
    flat = lists.filter(whole).flatten()
    x = flat.to_numpy(zero_copy_only=False).reshape(-1, width) if width else np.zeros((0, 0))  # a null becomes NaN
    fine = np.isfinite(x).all(axis=1)
    mask = whole.to_numpy(zero_copy_only=False).copy()
    if width:
        mask[mask] = fine
    else:
        mask[:] = False
    return x[fine], mask


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Blocks of up to ``SLICE_ROWS`` complete vectors."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(_matrix(batch.column(0), width)[0])
        if sum(map(len, held)) >= SLICE_ROWS:
            yield np.concatenate(held)
            held = []
    if sum(map(len, held)):
        yield np.concatenate(held)


def _task_spectrum(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.of_nothing(width)
    for block in _matrices(batches, width):
        found.add_rows(block)
    if found.n:
        yield pa.RecordBatch.from_pandas(_row(0, found), preserve_index=False)


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": np.array([part], np.int32), "n": [s.n], "mean": [s.mean], "eigenvalues": [s.values], "vectors": [s.vectors.ravel()]})


def _spectrum(n: int, mean: list[float], values: list[float], vectors: list[float]) -> Spectrum:
    width = len(mean)
    return Spectrum(int(n), np.array(mean), np.array(values), np.array(vectors).reshape(width, width))


def _merged(spectra: pd.DataFrame) -> pd.DataFrame:
    rows = [_spectrum(*r) for r in spectra[["n", "mean", "eigenvalues", "vectors"]].itertuples(index=False)]
    rows.sort(key=lambda s: (-s.n, tuple(s.mean)))
    for other in rows[1:]:
        rows[0].add(other)
    return _row(spectra["part"].iloc[0], rows[0])


def _scatter(x: np.ndarray) -> np.ndarray:
    return x.T @ x


def _summed(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``measure`` over all blocks of rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, _matrices(batches, width)), np.zeros(shape))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = rows.mapInArrow(task, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape)
    out.ravel()[found["place"].to_numpy()] = found["value"].to_numpy()
    return out
