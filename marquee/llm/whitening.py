"""Whitening of embeddings with eigenvectors found by contour integration (FEAST).

Entries are turned into whole numbers, so counts, sums and products over all rows are exact. The covariance of
the distinct vectors is a small table, one row and column per dimension. Its leading eigenvectors come from
integrals in the complex plane:

1. The number of eigenvalues above a value is the number of positive pivots of the covariance less that
   value (its inertia). Bisection cuts the range of the leading eigenvalues into short intervals with
   known counts and free edges.
2. Around each interval runs a circle. Solving ``(z - V) Y = Q`` at points z of the circle and adding the solutions up
   by a quadrature rule removes from the vectors Q nearly all that belongs to eigenvalues outside.
3. The covariance inside the space that is left (Rayleigh-Ritz) gives the eigenpairs; both steps repeat until they
   hold to double precision. An interval that yields another number than its inertia says is an error.

Intervals don't depend on each other, so each is a row and Spark solves them in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

SCALE, SHIFT = 64, 1_000_000
EXACT = 1 << 53
SUMS = pa.schema([("i", pa.int32()), ("j", pa.int32()), ("s", pa.decimal128(38, 0))])


def whole_numbers(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``x`` = floor(64 c) + 1,000,000 for each entry c; rows whose vector is null or has a null or non-finite entry go.

    Columns named x, whitened or deviation give way to those made here.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    others = [F.col(c) for c in rows.columns if c not in ("x", "whitened", "deviation")]
    return rows.filter(F.col(column).isNotNull() & usable).select(*others, x.alias("x"))


def matrix(batch: pa.RecordBatch, centre: np.ndarray) -> np.ndarray:
    """The batch's vectors less ``centre``, a row each; as Python integers where products may not fit 64 bits."""
    found = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(centre))
    if np.abs(found).max(initial=0) < 1 << 40:
        return found - centre
    return found.astype(object) - centre.astype(object)


def summed(rows: DataFrame, centre: np.ndarray, products: bool) -> dict[tuple[int, int], int]:
    """Exact sums over all rows: of each dimension as (i, -1), or of the products of each two as (i, j), and the row count as (-1, -1).

    Each task sends one row per sum, however many vectors it has, and Spark adds them up.
    """
    dims = len(centre)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        n = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = matrix(batch.slice(first, 4096), centre)
                n += len(part)
                if not products:
                    total = total + part.sum(axis=0).astype(object)
                elif part.dtype != object and len(part) * int(np.abs(part).max()) ** 2 < EXACT:
                    real = part.astype(float)  # every partial sum fits a double without rounding
                    total = total + (real.T @ real).astype(np.int64).astype(object)
                else:
                    part = part.astype(object)
                    total = total + part.T @ part
        if n:
            at = [(i, j) for i in range(dims) for j in range(i, dims)] if products else [(i, -1) for i in range(dims)]
            values = [total[i, j] if products else total[i] for i, j in at]
            found = [*zip(*at, strict=True)] if at else [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array([-1, *found[0]], pa.int32()), pa.array([-1, *found[1]], pa.int32()), pa.array([Decimal(int(v)) for v in [n, *values]], SUMS.field("s").type)], schema=SUMS)

    added = rows.select("x").mapInArrow(partial, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").cast("decimal(38,0)").alias("s"))
    return {(r["i"], r["j"]): int(r["s"]) for r in added.collect()}  # a row per pair of dimensions


def above(v: np.ndarray, value: float) -> int:
    """How many eigenvalues of the symmetric ``v`` are greater than ``value``: the positive pivots of ``v - value``."""
    work = v - value * np.eye(len(v))
    tiny, found = np.finfo(float).eps * (np.abs(v).max() or 1.0), 0
    for k in range(len(work)):
        pivot = work[k, k]
        pivot = pivot if abs(pivot) > tiny else -tiny
        found += pivot > 0
        work[k + 1 :, k + 1 :] -= np.multiply.outer(work[k + 1 :, k] / pivot, work[k, k + 1 :])
    return int(found)


def free_edge(v: np.ndarray, low: float, high: float) -> float:
    """A value inside (low, high), near the middle, with as wide a gap around it as a few tries find."""
    for gap in (0.05, 0.01, 1e-3, 1e-5, 1e-7):
        for part in (0.5, 0.42, 0.58, 0.35, 0.65, 0.27, 0.73):
            at, room = low + part * (high - low), gap * (high - low)
            if above(v, at - room) == above(v, at + room):
                return at
    return (low + high) / 2


def intervals(v: np.ndarray, components: int, most: int = 6) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) that together hold at least the ``components`` greatest eigenvalues, if so many are positive."""
    top = float(np.abs(v).sum(axis=1).max()) * 1.01  # no eigenvalue is greater than the largest row sum
    floor = top * len(v) * np.finfo(float).eps * 4
    wanted = min(components, above(v, floor)) if top > 0 else 0
    if not wanted:
        return []
    low, high = floor, top
    while above(v, (low + high) / 2) != wanted and high - low > 1e-9 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if above(v, middle) > wanted else (low, middle)
    edge = (low + high) / 2 if above(v, (low + high) / 2) == wanted else low
    if edge > floor and above(v, edge) == wanted:  # move it to the middle of its gap
        down, up = edge, edge
        for step in (edge * 10.0**-k for k in range(1, 8)):
            while down - step > floor and above(v, down - step) == wanted:
                down -= step
            while up + step < top and above(v, up + step) == wanted:
                up += step
        edge = (down + up) / 2
    going, found = [(edge, top)], []
    while going:
        a, b = going.pop()
        n = above(v, a) - above(v, b)
        if n and b > 8 * a:  # else small eigenvalues would lie close to the edge, as the circle sees it
            middle = free_edge(v, 2 * a, 6 * a)
            going += [(a, middle), (middle, b)]
        elif n > most and b - a > 1e-7 * top:
            middle = free_edge(v, a, b)
            going += [(a, middle), (middle, b)]
        elif n:
            found.append((a, b, n))
    return sorted(found, reverse=True)


def eigenpairs(v: np.ndarray, low: float, high: float, count: int, points: int = 8, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``v`` inside (low, high), falling, and their unit eigenvectors as columns."""
    size = min(len(v), 2 * count + 4)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(points)
    angles = np.pi / 2 * (nodes + 1)  # the upper half circle; the lower one gives the conjugate
    q = np.random.default_rng(3).normal(size=(len(v), size))
    scale, best = np.abs(v).sum(axis=1).max(), np.inf
    values, vectors = np.zeros(0), np.zeros((len(v), 0))
    for _ in range(rounds):
        space = np.zeros_like(q)
        for angle, weight in zip(angles, weights, strict=True):
            turn = radius * np.exp(1j * angle)
            space += weight / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(len(v)) - v, q.astype(complex))).real
        basis, _ = np.linalg.qr(space)
        ritz, inner = np.linalg.eigh(basis.T @ v @ basis)
        q = basis @ inner
        inside = np.flatnonzero((ritz > low) & (ritz <= high))
        if len(inside) == count:
            left = np.abs(v @ q[:, inside] - q[:, inside] * ritz[inside]).max() / scale
            if left < best:
                best, values, vectors = left, ritz[inside], q[:, inside]
            elif best < 1e-12:  # as near as rounding lets it come
                break
    if best > 1e-10:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but the integral does not settle on them")
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    return values[order], vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), range(count)] < 0, -1.0, 1.0)


def leading_eigenpairs(spark, v: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their eigenvectors as columns; eigenvalues that are zero but for rounding are left out."""
    cut = intervals(v, components)
    if not cut:
        return np.zeros(0), np.zeros((len(v), 0))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, vectors = eigenpairs(v, row["low"], row["high"], row["n"])
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), pa.array([x.tolist() for x in vectors.T], pa.list_(pa.float64()))], ["value", "vector"])

    rows = spark.createDataFrame([(float(a), float(b), n) for a, b, n in cut], "low double, high double, n int").repartition(len(cut), "low")
    found = sorted(rows.mapInArrow(solved, "value double, vector array<double>").collect(), key=lambda r: -r["value"])[:components]
    return np.array([r["value"] for r in found]), np.array([r["vector"] for r in found]).T


@dataclass
class Whitening:
    """What a fit found: ``n`` distinct vectors, sums of each dimension, covariance, eigenvalues and eigenvectors (columns)."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / np.trace(self.covariance)

    @property
    def identity_error(self) -> float:
        """Largest entry, without its sign, of the whitened vectors' covariance less the identity."""
        if not len(self.values):
            return 0.0
        turned = self.vectors / np.sqrt(self.values)
        return float(np.abs(np.einsum("ia,ij,jb->ab", turned, self.covariance, turned) - np.eye(len(self.values))).max())


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening:
    """Fit to the distinct vectors ``x`` of ``rows`` (whole numbers, all of one length). Without rows there are no components."""
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sizes = [r[0] for r in distinct.select(F.size("x")).distinct().limit(2).collect()]
    if len(sizes) > 1:
        raise ValueError("the vectors differ in length")
    if not sizes or not sizes[0]:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    dims = sizes[0]
    total = summed(distinct, np.zeros(dims, np.int64), products=False)
    n = total[-1, -1]
    sums = [total[i, -1] for i in range(dims)]
    # Centred on the mean's nearest whole number; what the rounding leaves is taken off exactly.
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    products = summed(distinct, centre, products=True)
    v = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            v[i, j] = v[j, i] = (n * products[i, j] - rest[i] * rest[j]) / n**2
    return Whitening(n, sums, v, *leading_eigenpairs(rows.sparkSession, v, components))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` (with ``x``) plus ``whitened``, a value per component, and ``deviation``, the exact sum of (n x - sums) squared over the dimensions.

    Both are null without a fit; ``deviation`` is a decimal, as it may not fit 64 bits in a large table.
    """
    n, sums = fitted.n, fitted.sums
    centre = np.array([round(s / n) for s in sums], np.int64) if n else np.zeros(0, np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], object)
    turned = fitted.vectors / np.sqrt(fitted.values)
    off = (rest / n).astype(float) if n else np.zeros(0)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = matrix(batch, centre)
            if part.dtype != object and len(centre) * (n * (int(np.abs(part).max(initial=0)) + 1)) ** 2 < 1 << 63:
                deviation = ((n * part - rest.astype(np.int64)) ** 2).sum(axis=1)
            else:
                deviation = ((n * part.astype(object) - rest) ** 2).sum(axis=1)
            white = np.einsum("ri,ik->rk", part.astype(float) - off, turned)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0))], [*batch.schema.names, "whitened", "deviation"])

    if not n:
        return rows.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(added, f"{schema}, whitened array<double>, deviation decimal(38,0)")
