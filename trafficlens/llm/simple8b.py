"""Simple-8b coding of ids into 64-bit words.

The low four bits of a word select how many ids it holds, and the other 60 are
shared out evenly among them, so small ids take little room. Ids are coded in
blocks of ``BLOCK`` that start with a word of their own. An id of more than 60
bits is an escape: its word only marks the place, and the id itself is kept in
a list beside the words. Blocks are independent, so all of them are coded and
decoded at once, a step of every block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 256
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
ESCAPE = 15


@dataclass(frozen=True)
class Packed:
    """Coded ids: where each block's words begin, and the escaped ids with their places."""

    size: int
    words: np.ndarray
    block_starts: np.ndarray
    escaped: np.ndarray
    escaped_places: np.ndarray


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For each place, the selector of the fullest word that may start there."""
    # How many selectors, from the fullest word on, leave too little room for an id.
    # Rounding to doubles may count a bit too much for ids above 2 ** 53, which only costs room.
    by_bits = np.searchsorted(WIDTHS[::-1], np.arange(66)).astype(np.uint8)
    room = by_bits[np.frexp(blocks.astype(np.float64))[1]]
    result = np.full((len(blocks), BLOCK), ESCAPE, np.uint8)
    needed = room[:, :BLOCK].copy()
    for count in range(1, int(COUNTS[-1]) + 1):
        np.maximum(needed, room[:, count - 1 : count - 1 + BLOCK], out=needed)
        selector = int(np.searchsorted(COUNTS, count))
        if COUNTS[selector] == count:
            np.copyto(result, selector, where=needed < len(COUNTS) - selector)
    return result


def pack(ids: np.ndarray) -> Packed:
    """Codes unsigned ids of up to 64 bits."""
    number = -(-len(ids) // BLOCK)
    # Zeros behind each block let its last word claim more ids than are left.
    blocks = np.zeros((number, BLOCK + int(COUNTS[-1])), np.uint64)
    filled = np.zeros(number * BLOCK, np.uint64)
    filled[: len(ids)] = ids
    blocks[:, :BLOCK] = filled.reshape(number, BLOCK)
    selectors = _selectors(blocks)

    begins = np.zeros((number, BLOCK), bool)
    sizes = np.append(COUNTS, [0, 1])
    ends = np.minimum(len(ids) - np.arange(number) * BLOCK, BLOCK)
    block, place = np.arange(number), np.zeros(number, np.int64)
    while len(block):
        begins[block, place] = True
        place = place + sizes[selectors[block, place]]
        going = place < ends[block]
        block, place = block[going], place[going]

    block, place = np.nonzero(begins)
    selector = selectors[block, place]
    words = selector.astype(np.uint64)
    flat, first = blocks.ravel(), block * blocks.shape[1] + place
    for number_of, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        chosen = np.flatnonzero(selector == number_of)
        word, start = words[chosen], first[chosen]
        for i in range(count if len(chosen) else 0):
            word |= flat[start + i] << np.uint64(4 + i * width)
        words[chosen] = word
    escapes = selector == ESCAPE
    return Packed(
        len(ids), words, np.searchsorted(block, np.arange(number + 1)), blocks[block[escapes], place[escapes]], block[escapes] * BLOCK + place[escapes]
    )


def unpack(packed: Packed, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the blocks that hold them are decoded."""
    stop = packed.size if stop is None else min(stop, packed.size)
    if start >= stop:
        return np.zeros(0, np.uint64)
    first, last = start // BLOCK, -(-stop // BLOCK)
    starts = packed.block_starts[first : last + 1]
    words = packed.words[starts[0] : starts[-1]]
    selector = (words & np.uint64(15)).astype(np.int64)
    sizes = np.append(COUNTS, [0, 1])[selector]
    before = np.cumsum(sizes) - sizes
    blocks = np.diff(starts)
    place = before - np.repeat(before[starts[:-1] - starts[0]], blocks)
    block = np.repeat(np.arange(last - first), blocks)
    result = np.zeros((last - first, BLOCK + int(COUNTS[-1])), np.uint64)
    flat, target = result.ravel(), block * result.shape[1] + place
    for number_of, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        chosen = np.flatnonzero(selector == number_of)
        word, begin = words[chosen] >> np.uint64(4), target[chosen]
        for i in range(count if len(chosen) else 0):
            flat[begin + i] = word & np.uint64(2 ** int(width) - 1)
            word >>= np.uint64(width)
    flat = result[:, :BLOCK].ravel()
    inside = (packed.escaped_places >= first * BLOCK) & (packed.escaped_places < last * BLOCK)
    flat[packed.escaped_places[inside] - first * BLOCK] = packed.escaped[inside]
    return flat[start - first * BLOCK : stop - first * BLOCK]
