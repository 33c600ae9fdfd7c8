"""Whitening of embeddings by an incremental eigendecomposition.

The covariance is never decomposed as a whole from the start. Every partition keeps a *spectrum*:
count, mean, and the eigenvectors and eigenvalues of the scatter of the vectors it has seen. A new
vector changes the scatter by a centred rank-one term; the new eigenvalues are the roots of a
secular equation, with deflation of the directions that the term does not touch. Spectra of
partitions are combined the same way, one eigenvector of the smaller at a time. A last pass over
the data projects its covariance on the combined eigenvectors (Rayleigh-Ritz), which removes what
rounding the many updates left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage

#: Vectors that a task turns into one triangular factor before it updates its spectrum.
BLOCK = 16_384
#: Spectra that one task combines.
FAN_IN = 64
#: Parts of an update that change the matrix by less than this share are left out (deflation).
DEFLATION = 1e-15


@dataclass
class Spectrum:
    """``count`` vectors with this ``mean`` and the scatter ``vectors @ diag(values) @ vectors.T``."""

    count: int
    mean: np.ndarray
    values: np.ndarray      # ascending
    vectors: np.ndarray     # columns


def _roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z^2 / (d - x))`` for ascending distinct ``d``, as (index, offset) from the nearest pole.

    One root lies between each two poles and one beyond the last. Bisection on the offset from the
    nearer pole keeps its relative precision, however close the two are.
    """
    squares = z * z
    gap = np.append(np.diff(d), squares.sum())
    delta = d[None, :] - d[:, None]
    with np.errstate(divide="ignore"):
        value = 1 + (squares / (delta - gap[:, None] / 2)).sum(axis=1)
    left = value >= 0                       # the root lies in the left half of its interval
    left[-1] = True
    pole = np.where(left, np.arange(len(d)), np.arange(len(d)) + 1)
    delta = d[None, :] - d[pole][:, None]   # the poles, seen from the nearer one
    low = np.where(left, 0.0, -gap / 2)
    high = np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    rows = np.arange(len(d))
    # Start from the two neighbouring poles' share of the equation, then halve in between.
    for _ in range(110):
        at = np.where((low > 0) & (high > 4 * low), np.sqrt(np.abs(low * high)),
                      np.where((high < 0) & (low < 4 * high), -np.sqrt(np.abs(low * high)), (low + high) / 2))
        near = np.where(at == 0, np.finfo(float).tiny, at)
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            f = 1 + (squares / (delta - near[:, None])).sum(axis=1)
        up = f < 0
        low, high = np.where(up, at, low), np.where(up, high, at)
        if (high - low <= 2e-16 * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return pole[rows], (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``x x^T`` is added to a symmetric matrix."""
    z = vectors.T @ x
    size = max(abs(values[0]), abs(values[-1]), z @ z)
    if not z.any():
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    least = DEFLATION * size / np.linalg.norm(z)
    # Deflation: of equal eigenvalues one takes the whole update, by a rotation of their vectors.
    last = None
    for i in np.flatnonzero(np.abs(z) > least):
        if last is not None and values[i] - values[last] <= 8 * DEFLATION * size:
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0.0, length
        last = i
    live = np.flatnonzero(np.abs(z) > least)
    if not len(live):
        return values, vectors
    d, w = values[live], z[live]
    pole, offset = _roots(d, w)
    distance = (d[:, None] - d[pole][None, :]) - offset[None, :]    # d_i - root_j, without cancellation
    # The update that has exactly these roots, so that the new vectors are orthogonal.
    ratio = -distance
    others = d[None, :] - d[:, None]
    np.fill_diagonal(others, 1.0)
    exact = np.sqrt(np.abs(np.prod(ratio / others, axis=1)))
    basis = np.copysign(exact, w)[:, None] / np.where(distance == 0, np.finfo(float).tiny, distance)
    basis /= np.linalg.norm(basis, axis=0)
    values[live], vectors[:, live] = d[pole] + offset, vectors[:, live] @ basis
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _add(spectrum: Spectrum | None, count: int, mean: np.ndarray, rows: np.ndarray) -> Spectrum:
    """Add ``count`` vectors with this mean, whose scatter is the sum of ``row row^T``."""
    if spectrum is None:
        spectrum = Spectrum(0, np.zeros(len(mean)), np.zeros(len(mean)), np.eye(len(mean)))
    total = spectrum.count + count
    shift = mean - spectrum.mean
    values, vectors = spectrum.values, spectrum.vectors
    for row in (*rows, shift * np.sqrt(spectrum.count * count / total)):
        values, vectors = rank_one_update(values, vectors, row)
    return Spectrum(total, spectrum.mean + shift * (count / total), values, vectors)


def add_vectors(spectrum: Spectrum | None, x: np.ndarray) -> Spectrum:
    """Add the rows of ``x``.

    More vectors than dimensions are first replaced by the rows of their triangular factor, which
    have the same scatter, so the number of updates does not grow with the block.
    """
    mean = x.mean(axis=0)
    centred = x - mean
    return _add(spectrum, len(x), mean, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)


def combine(a: Spectrum | None, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors, one eigenvector of ``b`` after the other."""
    return _add(a, b.count, b.mean, (b.vectors * np.sqrt(np.maximum(b.values, 0))).T)


@dataclass
class Whitening:
    """What ``fit_whitening`` learned; ``transform`` applies it."""

    count: int
    origin: np.ndarray          # a vector of the data; differences from it are exact for whole numbers
    sums: np.ndarray            # of the differences from ``origin``
    components: np.ndarray      # unit rows, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float
    identity_error: float       # of the whitened covariance, measured over the data


def _blocks(batches, column: str, origin: np.ndarray) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.column(column).slice(start, BLOCK)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1) - origin


def _spectra(vectors: DataFrame, column: str, origin: np.ndarray) -> DataFrame:
    """One spectrum per partition: (part, count, mean, values, vectors)."""
    def run(batches):
        from pyspark import TaskContext
        spectrum = None
        for x in _blocks(batches, column, origin):
            spectrum = add_vectors(spectrum, x)
        if spectrum is not None:
            yield _row(TaskContext.get().partitionId(), spectrum)

    return vectors.select(column).mapInArrow(run, _SCHEMA)


_SCHEMA = "part long, count long, mean array<double>, values array<double>, vectors array<double>"


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [part], "count": [s.count], "mean": [s.mean], "values": [s.values],
                                       "vectors": [s.vectors.ravel()]})


def _read(row) -> Spectrum:
    values = np.array(row["values"])
    return Spectrum(row["count"], np.array(row["mean"]), values, np.array(row["vectors"]).reshape(len(values), -1))


def _combined(spectra: DataFrame) -> Spectrum | None:
    """One spectrum of all, by a tree in which no task combines more than FAN_IN."""
    def merge(table: pa.Table) -> pa.Table:
        total = None
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            total = combine(total, _read(row))
        return pa.Table.from_batches([_row(table.column("part")[0].as_py() // FAN_IN, total)])

    spectra = cut_lineage(spectra)
    while spectra.count() > FAN_IN:
        spectra = cut_lineage(spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(merge, _SCHEMA))
    total = None
    for row in spectra.orderBy("part").collect():
        total = combine(total, _read(row))
    return total


def _projected(vectors: DataFrame, column: str, origin: np.ndarray, mean: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scatter of the centred vectors in ``basis`` (columns), and the sums of their differences from ``origin``."""
    def run(batches):
        scatter, sums = 0, 0
        for x in _blocks(batches, column, origin):
            sums = sums + x.sum(axis=0)
            y = (x - mean) @ basis
            scatter = scatter + y.T @ y
        if not isinstance(scatter, int):
            both = np.concatenate([scatter.ravel(), sums])
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(both)), pa.int32()), "s": pa.array(both)})

    rows = vectors.select(column).mapInArrow(run, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    both, size = np.array([r["s"] for r in rows]), basis.shape[1]
    return both[:size * size].reshape(size, size), both[size * size:]


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Components of the covariance (divisor: the number of rows) of all rows of ``vectors``.

    ``column`` holds arrays of numbers, all of one length and without missing or non-finite
    entries. Repeated rows count as often as they occur. Null for an empty table.
    """
    double = vectors.select(F.col(column).cast("array<double>").alias("x"))
    first = double.agg(F.min("x").alias("x")).first()["x"]
    if first is None:
        return None
    origin = np.array(first)
    start = _combined(_spectra(double, "x", origin))
    n, mean, basis = start.count, start.mean, start.vectors[:, ::-1]
    for last in (False, True):
        scatter, sums = _projected(double, "x", origin, mean, basis)
        mean_now = sums / n
        # The pass was centred on an earlier mean; the difference is a known rank-one term.
        off = basis.T @ (mean_now - mean)
        scatter, mean = (scatter - n * np.outer(off, off)) / n, mean_now
        if last:
            break
        values, turn = np.linalg.eigh((scatter + scatter.T) / 2)
        basis, values = np.linalg.qr(basis @ turn[:, ::-1])[0], np.maximum(values[::-1], 0)
    good = values > values[0] * 1e-13 if values[0] > 0 else np.zeros(len(values), dtype=bool)
    scale = np.sqrt(values[good])
    white = scatter[np.ix_(good, good)] / np.outer(scale, scale)
    error = float(np.abs(white - np.eye(len(white))).max()) if len(white) else 0.0
    return Whitening(n, origin, sums, basis.T, np.where(good, values, 0.0), float(np.trace(scatter)), error)


def transform(vectors: DataFrame, model: Whitening, column: str = "embedding", count: int | None = None) -> DataFrame:
    """``vectors`` with an array ``whitened``: the first ``count`` components, each of variance 1 over the fitted rows.

    A component without variance gives null. Other columns stay; an old ``whitened`` is replaced.
    """
    kept = [f for f in vectors.schema if f.name.lower() != "whitened"]
    mean, origin = model.sums / model.count, model.origin
    scale = np.sqrt(model.eigenvalues[:count])
    basis = (model.components[:count] / np.where(scale > 0, scale, 1)[:, None]).T

    def run(batches):
        for batch in batches:
            lists = batch.column("_x")
            if not batch.num_rows:
                continue
            x = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
            y = ((x - origin) - mean) @ basis
            y = pa.array(y.ravel(), mask=np.broadcast_to(scale == 0, y.shape).ravel())
            offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * len(scale))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.ListArray.from_arrays(offsets, y)],
                                             names=[*(f.name for f in kept), "whitened"])

    from pyspark.sql import types as T
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return (vectors.select(*(F.col(f"`{f.name}`") for f in kept), F.col(column).cast("array<double>").alias("_x"))
            .mapInArrow(run, schema))


def clean_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is usable: not null or empty, without null or non-finite entries.

    If lengths differ, the most frequent one (the greatest on a tie) counts as usable.
    """
    entry = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    good = vectors.where(F.coalesce(F.forall(F.col(column).cast("array<double>"), entry), F.lit(False)) & (F.size(column) > 0))
    top = good.groupBy(F.size(column).alias("n")).agg(F.count("*").alias("c")).orderBy(F.desc("c"), F.desc("n")).first()
    return good if top is None else good.where(F.size(column) == top["n"])
