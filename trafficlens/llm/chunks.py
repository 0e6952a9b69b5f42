"""Token ids of texts put together from those of their distinct chunks."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np


AT_ONCE = 1 << 12


class ChunkIds:
    """Encodes every distinct chunk once and remembers its ids.

    Tokenizers that never join characters across a chunk's edge give a text
    the ids of its chunks in order, so frequent words need no second look.
    At ``limit`` chunks the memory is emptied and filled anew.

    Spark runs a task on every core, so tokenizers get no threads of their own:
    those of all tasks would spend much of their time waiting for each other.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1 << 18):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        """Empties the memory."""
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def ids_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in order, and where each chunk's ids begin."""
        if len(self.places) > self.limit:
            self.forget()
        new = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            # Tokenizers return large objects, so they get a limited number of chunks at a time.
            for start in range(0, len(new), AT_ONCE):
                found = self.encode(new[start : start + AT_ONCE])
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
                self.ids = np.concatenate([self.ids, flat])
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        place = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))
        return pick_runs(self.ids, self.ends, place)


def pick_runs(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` one after the other, and where each begins; run i lies between ``starts[i]`` and the next."""
    sizes = np.diff(starts)[runs]
    begins = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(starts[runs] - begins[:-1], sizes)
    places += np.arange(len(places))
    return values[places], begins
