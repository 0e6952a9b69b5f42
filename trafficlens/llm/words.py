"""Words of text columns, cut with Arrow kernels a batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working copies of a batch (lower-cased text, words, codes) take several
# times the text's size, so larger batches are worked off in slices.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text each, or one row if that is longer.

    Python workers outlive their tasks, so memory that is free after the last
    slice goes back to the system, where the next stage may need it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words begin (one offset more than texts).

    Words are runs of anything but the ASCII white space ``\\x20 \\x09-\\x0D``;
    ``lower`` maps A-Z only. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    offsets = lists.offsets.to_numpy()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(real)))
    return words.filter(pa.array(real)), before[offsets - offsets[0]]


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets, 0 for empty texts."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    result = np.zeros(len(offsets) - 1, kind)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        result[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return result


def strings(texts: pa.Array) -> list[str]:
    """The same as ``to_pylist`` for texts that are not null, several times as fast."""
    return texts.to_numpy(zero_copy_only=False).tolist()
