"""Whitening of vectors by the principal components of their covariance.

Vectors are put on a grid, so that sums and products are whole numbers: the
covariance comes out exact and the same in any order. Its eigenvectors are found
in single precision and then corrected by Ogita-Aishima iterations, which need
matrix products only and double the number of right digits each time. Where
eigenvalues lie so close together that this can't tell their vectors apart, a
small eigenproblem within their common space does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved

# More precise than double where the machine offers it.
PRECISE = np.longdouble
# Products of whole numbers are exact in double precision up to here.
EXACT = 2**53


def _close_groups(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Places of eigenvalues with a neighbour nearer than ``gap``, group by group."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(group) > 1:
            yield group


def refine(a: np.ndarray, x: np.ndarray, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of a symmetric matrix, from approximate eigenvectors."""
    a, x = a.astype(PRECISE), x.astype(PRECISE)
    size, one = np.abs(a).sum(axis=1).max(), np.eye(len(a), dtype=PRECISE)
    for _ in range(turns):
        wrong_angle, turned = one - x.T @ x, x.T @ a @ x
        # Rounding makes it unsymmetric, which nearly equal eigenvalues would magnify into wrong angles.
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(wrong_angle))
        left = turned - np.diag(values)
        gap = 2 * (np.linalg.norm(left.astype(float)) + size * np.linalg.norm(wrong_angle.astype(float)))
        between = values[None, :] - values[:, None]
        close = np.abs(between) <= gap
        step = np.where(close, wrong_angle / 2, (turned + values * wrong_angle) / np.where(close, 1, between))
        x = x + x @ step
        for group in _close_groups(values, gap):
            own, middle = x[:, group], values[group].mean()
            inner = own.T @ (a @ own - middle * own)
            x[:, group] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
        if np.abs(step).max() < np.finfo(float).eps / 64:
            break
    # Within the space of nearly equal eigenvalues the last step may have been long enough to leave a wrong angle.
    x = x + x @ (one - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    return ((x * (a @ x)).sum(axis=0)), x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit vectors, each with its largest entry above zero."""
    scale = max(float(np.abs(a).max(initial=0)), np.finfo(float).tiny)
    values, x = refine(a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1])
    order = np.argsort(-values, kind="stable")
    values, x = values[order] * scale, x[:, order]
    return values, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])


def _sums(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Adds up a matrix per batch of grid vectors; its entries are the only rows that are shuffled."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of_batch(_grid_matrix(batch.column("x")))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    entries = rows.select("x").mapInArrow(run, f"entry bigint, value {kind}")
    value = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "bigint" else F.sum("value")
    found = entries.groupBy("entry").agg(value.alias("value")).orderBy("entry").collect()
    return np.array([row.value if kind == "double" else int(row.value) for row in found], float if kind == "double" else object)


def _grid_matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy().reshape(len(x), -1)


@dataclass(frozen=True)
class Whitening:
    """What is learned from ``n`` vectors: per-dimension ``sums``, and eigenvalues and unit vectors of their covariance."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Grid vectors in whitened coordinates."""
        # The whole part of the mean is taken off exactly.
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([float(Fraction(int(s) % self.n, self.n)) for s in self.sums])
        return ((x - whole) - rest) @ (self.vectors / np.sqrt(self.values))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns from a column ``x`` of grid vectors, all of one length; None for an empty table.

    Only the covariance reaches the driver, whose size is that of the vectors.
    Directions without any variance have no component.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _sums(vectors, lambda x: x.sum(axis=0), "bigint")
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        near = x - centre
        if len(x) * float(np.abs(near).max(initial=0)) ** 2 < EXACT:
            near = near.astype(float)
        return (near.T @ near).astype(np.int64)

    size = len(sums)
    rest = [Fraction(s, n) - int(c) for s, c in zip(sums, centre)]
    entries = _sums(vectors, products, "bigint").reshape(size, size)
    # The centre is a whole number near the mean; what is left between them is taken off exactly.
    exact = [[Fraction(entries[i, j], n) - rest[i] * rest[j] for j in range(size)] for i in range(size)]
    covariance = np.array([[PRECISE(float(v)) + PRECISE(float(v - Fraction(float(v)))) for v in row] for row in exact])
    values, axes = eigenvectors(covariance)
    kept = np.flatnonzero(values > max(values[0], 0) * size * np.finfo(float).eps)[:components]
    return Whitening(n, sums, float(np.trace(covariance)), values[kept].astype(float), axes[:, kept].astype(float))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, as its worst entry."""
    if not len(model.values):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    size = len(model.values)
    found = _sums(vectors, products, "double").reshape(size, size) / model.n
    return float(np.abs(found - np.eye(size)).max())


def on_grid(vector: Column, scale: int, width: Column) -> Column:
    """Whole numbers of steps of ``1 / scale``, rounded down; shorter vectors are filled up with zeros."""
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("bigint"), width - F.size(vector)))


def whiten(vectors: DataFrame, components: int, scale: int = 256) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every vector and component.

    Vectors are rounded down to a grid of ``1 / scale``, and equal ones count
    once for the covariance, ``n`` in all. ``deviation`` is the squared distance
    of the vector from the mean in steps of the grid times ``n``, a whole number,
    or null if that is beyond a long. ``explained`` is the component's share of
    all variance, and ``identity_error`` is measured on the whitened vectors.

    Vectors that are null or hold null or non-finite entries are left out, and
    shorter ones filled up with zeros. Zero vectors, repeated rows and repeated or
    null ids are kept; other columns are ignored. There are fewer components, or
    none, if the vectors vary in fewer directions.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    sound = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    width = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = sound.select("vec_id", on_grid(F.col("embedding"), scale, F.lit(width)).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct_vectors")
    model = fit(distinct, components) if width else None
    error = identity_error(distinct, model) if model else 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(model.values) or not batch.num_rows:
                continue
            x, count = _grid_matrix(batch.column("x")), len(model.values)
            farthest = max(float(np.abs(x).max()), max(abs(s) for s in model.sums) / model.n)
            wide = width * (2 * model.n * farthest) ** 2 >= 2**63
            apart = x.astype(object if wide else np.int64) * model.n - model.sums.astype(object if wide else np.int64)
            deviation = (apart * apart).sum(axis=1)
            deviation = pa.array([int(d) if d < 2**63 else None for d in deviation], pa.int64())
            owner = pa.array(np.repeat(np.arange(batch.num_rows), count))
            columns = [
                batch.column("vec_id").take(owner),
                np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows),
                pa.repeat(pa.scalar(model.n, pa.int64()), len(owner)),
                deviation.take(owner),
                model.apply(x).ravel(),
                np.tile(model.values / model.trace, batch.num_rows),
                np.full(len(owner), error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], COLUMNS)

    return rows.mapInArrow(run, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
