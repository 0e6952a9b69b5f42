"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector in double precision; shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    width = int(sizes.max(initial=0))
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    result = np.zeros((len(sizes), width))
    result[np.arange(width) < sizes[:, None]] = values
    return result


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
