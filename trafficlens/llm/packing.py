"""Packing tokenised documents into sequences of a fixed length, planned from a histogram.

How many documents there are of each length is all that the plan needs: best-fit
over these counts, longest first, says how many sequences get which lengths and
where. Documents then take the planned places by their rank among those of their
length. So the plan is as small and as quick for any number of documents, and no
task ever looks for a free sequence.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from trafficlens.llm.chunks import ChunkIds, pick_runs
from trafficlens.llm.storage import saved
from trafficlens.llm.words import strings, text_slices

# Text that is encoded at once.
BATCH_BYTES = 4 << 20


# A byte-level vocabulary writes printable bytes as themselves and the others,
# the space among them, as the characters from number 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = (byte for byte in range(256) if byte not in _PRINTABLE)
BYTE_CHARACTERS = {byte: chr(256 + number) for number, byte in enumerate(_OTHERS)}
# Latin letters, which all versions of Unicode agree on, end here.
LATIN_END = "\u0250"


class SpacedEncoder:
    """Encodes texts with a byte-level tokenizer whose tokens hold a space at their start only.

    Such a tokenizer gives a text the ids of its pieces before each space, one
    after the other, and a piece that of its letters and of the marks that
    close it. Each of these is encoded once and remembered. A space between
    other white space belongs to a longer run, and special tokens are looked
    for in whole texts, so texts with either are encoded as they are.
    """

    CLOSING_MARKS = ".,;:!?"
    WHOLE = r"[\s\v\p{Z}\x{85}] (?:[\s\v\p{Z}\x{85}]|$)|<\|"

    def __init__(self, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.encode_texts = lambda texts: [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.merge = tokenizer.model.tokenize
        self.cache = ChunkIds(self._encode_pieces, limit=3 << 18)
        self.end_id = end_id

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece; those of Latin letters alone can't be split further and go straight to the merges."""
        others = [p for p in pieces if not (p.removeprefix(" ").isalpha() and max(p) < LATIN_END)]
        found = dict(zip(others, self.encode_texts(others)))
        return [
            found[p] if p in found else [t.id for t in self.merge(p.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            for p in pieces
        ]

    def _ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and where each one's begin."""
        core = pc.ascii_rtrim(pieces, characters=self.CLOSING_MARKS)
        splits = pc.match_substring_regex(core, r"[\p{L}\p{N}]$")
        core = pc.if_else(splits, core, pieces).dictionary_encode()
        marks = pc.if_else(splits, pc.replace_substring_regex(pieces, r"(?s)^.*[\p{L}\p{N}]", ""), "").dictionary_encode()
        ids, starts = self.cache.ids_of(strings(core.dictionary) + strings(marks.dictionary))
        parts = np.stack([core.indices.to_numpy(), marks.indices.to_numpy() + len(core.dictionary)], axis=1)
        ids, starts = pick_runs(ids, starts, parts.ravel())
        return ids, starts[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, each text's followed by the end id, and the number of each text's ids."""
        texts = pc.fill_null(texts, "")
        count = len(texts)
        whole = pc.match_substring_regex(texts, self.WHOLE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        distinct, unit = coded.dictionary, coded.indices.to_numpy().copy()
        firsts = distinct.take(pa.array(unit[bounds[:-1]]))
        # All pieces but a text's first bring their space with them.
        spaced = pc.binary_join_element_wise("", distinct, " ")
        ids, starts = self._ids_of(pa.concat_arrays([spaced, firsts]))
        own = self.encode_texts(texts.filter(whole).to_pylist())
        ids = np.concatenate([ids, [self.end_id], *own])
        starts = np.concatenate([starts, starts[-1] + np.cumsum([1, *map(len, own)])])

        end = len(distinct) + count
        unit[bounds[:-1]] = len(distinct) + np.arange(count)
        unit[bounds[:-1][whole.to_numpy(zero_copy_only=False)]] = end + 1 + np.arange(len(own))
        ids, begins = pick_runs(ids, starts, np.insert(unit, bounds[1:], end))
        return ids.astype(np.uint32), np.diff(begins[bounds[1:] + np.arange(1, count + 1)], prepend=0)


@lru_cache(maxsize=2)
def _encoder(file_name: str, end_id: int) -> SpacedEncoder:
    return SpacedEncoder(SparkFiles.get(file_name), end_id)


def cut_long(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, piece, length)`` of all pieces; of a document cut in several, the first takes what is over."""
    pieces = np.maximum(-(-sizes // capacity), 1)
    document = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * capacity
    return document, piece, np.where(piece == 0, first[document], capacity)


def ranks_within(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each value's rank among its equals, after the ``seen`` ones of earlier calls, which are counted on."""
    order = np.argsort(values, kind="stable")
    found = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(found, found) + seen[found]
    seen += np.bincount(values, minlength=len(seen))
    return ranks


def encode_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids, task, rank)``: the token ids of all documents in pieces of at most ``capacity``.

    Null and empty texts consist of the end id. ``ids`` holds little-endian
    32-bit numbers, ``start`` counts the document's ids before the piece, and
    ``rank`` is the piece's among those of its length in the same ``task``.
    ``doc_id`` may be null or repeated; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for part in text_slices(batches, "text", BATCH_BYTES):
            ids, sizes = _encoder(name, end_id).encode(part.column("text"))
            document, piece, length = cut_long(sizes, capacity)
            ends = np.cumsum(length)
            offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
            cut = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            start = ends - length - (np.cumsum(sizes) - sizes)[document]
            columns = [part.column("doc_id").take(pa.array(document)), piece.astype(np.int32), start, length, cut]
            columns += [np.full(len(length), task, np.int32), ranks_within(length, seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids", "task", "rank"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, rank bigint")


# The plan has a row per run of pieces of one length that fill neighbouring
# sequences alike: how many go into each, from which place on.
PLAN_COLUMNS = ("length", "first_rank", "first_sequence", "each", "offset")


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit over the number of pieces of every length, longest first; rows as in ``PLAN_COLUMNS``."""
    rooms: list[int] = []
    open_sequences: dict[int, list[tuple[int, int]]] = {}
    plan, used = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            if room not in open_sequences:
                insort(rooms, room)
                open_sequences[room] = []
            open_sequences[room].append((first, number))

    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            # The least room that is enough; new sequences if there is none.
            place = bisect_left(rooms, length)
            room = rooms[place] if place < len(rooms) else capacity
            each = min(room // length, left)
            if place < len(rooms):
                first, number = open_sequences[room].pop()
                if not open_sequences[room]:
                    del open_sequences[room], rooms[place]
            else:
                first, number = used, left // each
                used += number
            filled = min(number, left // each)
            plan.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, filled)
            leave(room, first + filled, number - filled)
            left, rank = left - filled * each, rank + filled * each
    return np.array(plan, np.int64).reshape(-1, len(PLAN_COLUMNS))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length``, ``task`` and ``rank``.

    Sequences hold up to ``capacity`` tokens, without gaps. Which of several
    pieces of one length gets which place means nothing, so it follows from
    where they were encoded. All other columns are kept.
    """
    pieces = saved(pieces, "pieces")
    lengths = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_pieces")), "piece_lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in lengths.groupBy("length").agg(F.sum("_pieces")).collect():
        counts[length] = number
    length, first_rank, first_sequence, each, offset = plan_sequences(counts, capacity).T
    starts = np.concatenate(([0, 0], np.cumsum(counts[1:])))
    order = np.lexsort((first_rank, length))
    # Places of all lengths in one row: a piece's own is its rank after all shorter pieces.
    firsts = (starts[length] + first_rank)[order]
    length, first_sequence, each, offset = (column[order] for column in (length, first_sequence, each, offset))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = starts[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            run_of = np.searchsorted(firsts, place, side="right") - 1
            sequence, position = np.divmod(place - firsts[run_of], each[run_of])
            columns = [*batch.columns, pa.array(first_sequence[run_of] + sequence), pa.array(offset[run_of] + position * length[run_of])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    # Pieces of equal length in earlier tasks come first; a row per length and task is enough to count them.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lengths.select("length", "task", F.coalesce(F.sum("_pieces").over(before), F.lit(0)).alias("_earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("_earlier")).select(pieces.columns)
    schema = StructType([*ranked.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(run, schema).drop("task", "rank")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of whole sequences, from packed pieces that still have theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
