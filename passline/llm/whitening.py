"""Whitened vectors: projections on the principal components, each scaled to unit variance.

The components come from contour integration (the FEAST method): solves with the covariance, shifted by complex points around an interval of
eigenvalues, leave only what belongs to eigenvalues inside. Counts of eigenvalues by inertia choose the intervals and prove that none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.tables import stored

#: Components of one interval at most, unless equal eigenvalues keep it from being cut.
_MOST = 4
_LARGEST = float(1 << 52)
_EXACT = pa.decimal128(38, 0)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``: the positive pivots of an LDL' factorisation.

    The largest remaining diagonal entry is the next pivot. Should all of them vanish, the largest entry of all makes a pivot of two rows, one of each sign.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        p = int(np.abs(np.diag(a)).argmax())
        i, j = np.unravel_index(np.abs(a).argmax(), a.shape)
        if a[i, j] == 0:
            break
        if abs(a[p, p]) >= 0.1 * abs(a[i, j]):
            above += a[p, p] > 0
            rest = np.delete(np.arange(len(a)), p)
            a = a[np.ix_(rest, rest)] - np.outer(a[rest, p], a[p, rest]) / a[p, p]
        else:
            above += 1
            rest = np.delete(np.arange(len(a)), [i, j])
            both = a[np.ix_([i, j], rest)]
            a = a[np.ix_(rest, rest)] - both.T @ np.linalg.solve(a[np.ix_([i, j], [i, j])], both)
    return int(above)


def _cut_below(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A point between two eigenvalues with at least ``wanted`` above it, and how many there are.

    The gap it lies in is wide enough to tell both sides apart; equal eigenvalues stay together.
    """
    def edge(count: int) -> tuple[float, float]:
        """Closest bounds of the ``count``-th largest eigenvalue."""
        low, high = -1e-3 * top, 1.001 * top
        while high - low > 1e-9 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= count else (low, middle)
        return low, high

    while wanted < len(matrix):
        low, high = edge(wanted)[0], edge(wanted + 1)[1]
        if low - high > 1e-6 * top:
            return (low + high) / 2, wanted
        wanted += 1
    return -0.1 * top, len(matrix)


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(16)
    centre, radius = (low + high) / 2, (high - low) / 2
    turn = np.exp(1j * np.pi * (1 + nodes) / 2)  # the upper half of the circle; the lower half adds the conjugate
    basis = np.random.default_rng(7).normal(size=(size, min(size, 2 * count + 4)))
    for _ in range(60):
        filtered = np.zeros_like(basis)
        for z, w in zip(turn, weights):
            filtered += (w / 2 * radius * z * np.linalg.solve((centre + radius * z) * np.eye(size) - matrix, basis.astype(complex))).real
        basis = np.linalg.qr(filtered)[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz
        basis, found = basis @ mixes, (values > low) & (values < high)
        left = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if found.sum() == count and left <= 1e-14 * size * np.abs(matrix).max():
            break
    if found.sum() != count:
        raise ArithmeticError(f"{found.sum()} of {count} eigenvalues found between {low} and {high}")
    return values[found][::-1], basis[:, found][:, ::-1]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Those with less than 1e-12 of the largest variance are left out, so there may be fewer.
    """
    scale = np.trace(matrix)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = (matrix + matrix.T) / 2 / scale
    top = min(np.abs(matrix).sum(axis=1).max(), 1.0) * 1.01
    values, vectors, high, done = [], [], top, 0
    while done < min(most, len(matrix)):
        low, above = _cut_below(matrix, min(done + _MOST, most, len(matrix)), top)
        e, v = _inside(matrix, low, high, above - done)
        values.append(e)
        vectors.append(v)
        high, done = low, above
    values, vectors = np.concatenate(values)[:most], np.concatenate(vectors, axis=1)[:, :most]
    some = values > 1e-12 * values[0]
    return values[some] * scale, vectors[:, some]


@dataclass
class Whitening:
    """What whitens integer vectors of one length. Its size depends on that length only."""

    count: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray  # as columns
    total: float  # variance over all dimensions


def _sums(rows: DataFrame, matrix_of, names: str) -> dict[int, np.ndarray]:
    """Adds up exact integer matrices that tasks make of their vectors, by the vectors' length.

    Spark adds the tasks' entries, so the driver gets one matrix per length.
    """
    def partial(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, vectors in _by_length(batch.column(0)):
                totals[length] = totals.get(length, 0) + matrix_of(length, vectors)
        for length, total in totals.items():
            entries = [Decimal(int(x)) for x in total.ravel()]
            for at in range(0, len(entries), 50_000):
                some = entries[at:at + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array([length] * len(some), pa.int64()), pa.array(range(at, at + len(some)), pa.int64()),
                                                  pa.array(some, _EXACT)], ["length", "entry", "value"])

    added = rows.mapInArrow(partial, "length long, entry long, value decimal(38,0)").groupBy("length", "entry").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, int]] = {}
    for r in added.collect():
        found.setdefault(r.length, {})[r.entry] = int(r.value)
    return {length: np.array([entries[i] for i in range(len(entries))], object) for length, entries in found.items()}


def _by_length(column: pa.Array):
    """Integer vectors of each length in a batch, as matrices."""
    sizes = np.diff(column.offsets.to_numpy())
    for length in np.unique(sizes).tolist():
        flat = column.filter(pa.array(sizes == length)).flatten().to_numpy()
        yield length, flat.reshape(int((sizes == length).sum()), length)


def _product(vectors: np.ndarray) -> np.ndarray:
    """``vectors' @ vectors`` without rounding, whatever its size."""
    most = int(np.abs(vectors).max(initial=0))
    if most * most * max(len(vectors), 1) < 1 << 53:
        return np.rint(vectors.T.astype(float) @ vectors.astype(float)).astype(object)
    vectors = vectors.astype(object)
    return vectors.T @ vectors


def fitted(rows: DataFrame, most: int) -> dict[int, Whitening]:
    """Whitenings of integer vectors, one for each length that occurs. All sums are exact."""
    firsts = _sums(rows, lambda length, v: np.concatenate([[len(v)], v.astype(object).sum(axis=0)]) if length else np.array([len(v)], object), "sums")
    middle = {length: np.array([round(int(s) / int(x[0])) for s in x[1:]], object) for length, x in firsts.items()}
    centres = {length: m.astype(np.int64) for length, m in middle.items() if length}
    products = _sums(rows.where(F.size(rows.columns[0]) > 0), lambda length, v: _product(v - centres[length]), "products")
    models = {}
    for length, first in firsts.items():
        n, sums = int(first[0]), [int(s) for s in first[1:]]
        # Entries were centred on whole numbers. What is left of the means comes off here, still in whole numbers.
        left = np.array([s - n * int(m) for s, m in zip(sums, middle[length])], object)
        scatter = n * products[length].reshape(length, length) - np.outer(left, left) if length else np.zeros((0, 0), object)
        covariance = np.array([[int(x) / (n * n) for x in row] for row in scatter], float).reshape(length, length)
        variances, components = leading_components(covariance, most)
        models[length] = Whitening(n, sums, variances, components, sum(int(scatter[i, i]) for i in range(length)) / (n * n))
    return models


def whitened(vectors: DataFrame, most: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Projections of vectors on their ``most`` leading principal components, with unit variance each.

    An entry ``c`` counts as the whole number ``floor(scale * c) + shift``, so that sums over any number of rows are exact. Returns per row: the id column,
    ``n`` (vectors of its length), ``deviation`` (exact squared distance between ``n`` times the vector and the sum of all, decimal), ``whitened``
    (an array, the largest component first) and ``explained`` (each component's share of all variance).

    Vectors that are null or hold null or non-finite entries, or entries whose whole number passes 2^52, are left out. Repeated rows and null ids are kept. Vectors of
    different lengths are whitened apart. Without variance, as with a single vector or empty ones, the arrays are empty.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale) + shift)
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))
    rows = stored(vectors.where(usable).select(F.col(id_col).alias("id"), whole.cast("array<long>").alias("x")), "whole-vectors")
    models = vectors.sparkSession.sparkContext.broadcast(fitted(rows.select("x"), most))
    kind = rows.schema["id"].dataType.simpleString()

    def projected(batches):
        for batch in batches:
            sizes = np.diff(batch.column("x").offsets.to_numpy())
            for length, x in _by_length(batch.column("x")):
                m = models.value[length]
                from_mean = _from_mean(x, m)
                out = (from_mean / m.count).astype(float) @ m.components / np.sqrt(m.variances)
                count, width = len(x), len(m.variances)
                ends = pa.array(np.arange(count + 1) * width, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").filter(pa.array(sizes == length)), pa.array(np.full(count, m.count)),
                    pa.array([Decimal(int(d)) for d in _squares(from_mean)], _EXACT), pa.ListArray.from_arrays(ends, pa.array(out.ravel(), pa.float64())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(m.variances / (m.total or 1), count), pa.float64()))],
                    ["id", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(projected, f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>").withColumnRenamed("id", id_col)


def _from_mean(x: np.ndarray, m: Whitening) -> np.ndarray:
    """``n`` times each vector less the sum of all: whole numbers, so that no digit is lost."""
    most = max([int(np.abs(x).max(initial=0)) * m.count, *map(abs, m.sums)], default=0)
    return x * m.count - np.array(m.sums, np.int64) if most < 1 << 62 else x.astype(object) * m.count - np.array(m.sums, object)


def _squares(from_mean: np.ndarray) -> np.ndarray:
    most = int(np.abs(from_mean).max(initial=0))
    return (from_mean ** 2 if most ** 2 * max(from_mean.shape[1], 1) < 1 << 62 else from_mean.astype(object) ** 2).sum(axis=1)


def identity_error(rows: DataFrame, column: str = "whitened") -> Column:
    """How far the covariance of whitened rows is from the identity: its largest difference. Null without components."""
    width = rows.select(F.max(F.size(column))).first()[0] or 0
    if not width:
        return F.lit(None).cast("double")
    pairs = [F.covar_pop(F.col(column)[i], F.col(column)[j]) - float(i == j) for i in range(width) for j in range(i + 1)]
    return F.lit(max(abs(x) for x in rows.select(*pairs).first()))


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened components, with the share of variance of each and a measured check of the whole."""
    rows = stored(whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet")), "whitened-vectors")
    return rows.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), identity_error(rows).alias("identity_error"), F.posexplode(
        F.arrays_zip("whitened", "explained")).alias("component", "_one")).select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "_one.whitened", "_one.explained", "identity_error")
