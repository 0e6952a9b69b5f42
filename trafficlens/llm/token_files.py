"""Files of token ids for training, written and read in parallel.

Texts are sorted by ``doc_id``; every task encodes a range of them and writes
one file. A file is a series of sections, each with the ids of several texts in
Simple-8b coding::

    8 bytes   "TOKENS8B"
    5 x 8     numbers of texts, ids, words, blocks and escaped ids
    8 each    doc_id of each text (signed), then whether it has one
    8 each    number of ids of each text
    8 each    words; where each block's words begin, and their end
    8 each    escaped ids, then their places

All numbers are little-endian. A table of files names those that count, so
files left by a lost task do no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm.chunks import ChunkIds, pick_runs
from trafficlens.llm.simple8b import Packed, pack, unpack
from trafficlens.llm.storage import saved
from trafficlens.llm.words import split_words, strings, text_slices
from trafficlens.session import new_work_folder

MAGIC = b"TOKENS8B"
# Text that is encoded at once, and so the size of a section.
SECTION_BYTES = 4 << 20


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Distinct words are encoded once. If the tokenizer also ignores case and
    keeps closing marks apart from letters, words that differ only in these
    share the ids of their letters.
    """

    CLOSING_MARKS = ".,;:!?%#$&"

    def __init__(self, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encode(words: list[str]) -> list[list[int]]:
            return [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        small, capital, marks, both = encode(["a", "A", ".,", "A.,"])
        self.splits = small == capital and both == small + marks
        self.cache = ChunkIds(encode, limit=3 << 18)
        self.end_id = end_id

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and where each word's ids begin."""
        if not self.splits:
            return self.cache.ids_of(strings(words))
        core = pc.ascii_rtrim(words, characters=self.CLOSING_MARKS)
        # Special tokens are recognised before case is ignored, so what may hold one stays whole. The lower
        # case of a dotted capital I ends with a mark of its own, which would join those after it.
        splits = pc.and_(pc.match_substring_regex(core, r"[\p{L}\p{N}]$"), pc.invert(pc.match_substring_regex(words, r"<\||\x{130}")))
        core = pc.if_else(splits, pc.ascii_lower(core), words).dictionary_encode()
        marks = pc.if_else(splits, pc.replace_substring_regex(words, r"(?s)^.*[\p{L}\p{N}]", ""), "").dictionary_encode()
        ids, starts = self.cache.ids_of(strings(core.dictionary) + strings(marks.dictionary))
        parts = np.stack([core.indices.to_numpy(), marks.indices.to_numpy() + len(core.dictionary)], axis=1)
        ids, starts = pick_runs(ids, starts, parts.ravel())
        return ids, starts[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, each text's followed by the end id, and the number of each text's ids."""
        words, offsets = split_words(texts, lower=False)
        coded = words.dictionary_encode()
        known, starts = self._ids_of(coded.dictionary)
        known, starts = np.append(known, np.int32(self.end_id)), np.append(starts, len(known) + 1)
        # The end of a text counts as one more word.
        ends = offsets[1:] + np.arange(len(texts))
        word = np.full(len(words) + len(texts), len(starts) - 2, np.int32)
        is_word = np.ones(len(word), bool)
        is_word[ends] = False
        word[is_word] = coded.indices.to_numpy()
        ids, begins = pick_runs(known, starts, word)
        return ids, np.diff(begins[ends + 1], prepend=0)


@lru_cache(maxsize=2)
def _encoder(file_name: str, end_id: int) -> WordEncoder:
    return WordEncoder(SparkFiles.get(file_name), end_id)


def write_section(file: BinaryIO, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
    packed = pack(ids.astype(np.uint64))
    file.write(MAGIC)
    for numbers in (
        [len(doc_ids), packed.size, len(packed.words), len(packed.block_starts) - 1, len(packed.escaped)],
        doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False), sizes,
        packed.words, packed.block_starts, packed.escaped, packed.escaped_places,
    ):
        file.write(np.asarray(numbers).astype("<u8" if numbers is packed.words or numbers is packed.escaped else "<i8").tobytes())


def read_sections(file: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(doc_ids, ids, sizes)`` of one section after the other."""

    def numbers(count: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(file.read(8 * count), kind)

    while magic := file.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        texts, size, words, blocks, escaped = numbers(5).tolist()
        doc_ids, known, sizes = numbers(texts), numbers(texts), numbers(texts)
        packed = Packed(size, numbers(words, "<u8"), numbers(blocks + 1), numbers(escaped, "<u8"), numbers(escaped))
        yield pa.array(doc_ids, mask=known == 0), unpack(packed), sizes


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Writes the ids of all texts in ascending order of ``doc_id`` to new files in ``folder``.

    Returns ``(number, file, start, n_tokens)``: the files in order, and how
    many ids are before and in each. ``folder`` must be on storage that all
    executors share; it is created if needed. Null and empty texts consist of
    the end id. Texts without ``doc_id`` come first, and those that share one
    are ordered by a hash of the text. Other columns are ignored. An empty
    table writes no file.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total, file = TaskContext.get().partitionId(), 0, None
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{number:06d}-{uuid.uuid4().hex}.tokens"
        try:
            for part in text_slices(batches, "text", SECTION_BYTES):
                if file is None:
                    store.create_dir(root, recursive=True)
                    file = store.open_output_stream(f"{root}/{path}")
                ids, sizes = _encoder(name, end_id).encode(part.column("text"))
                write_section(file, part.column("doc_id"), ids, sizes)
                total += len(ids)
        finally:
            if file is not None:
                file.close()
        if file is not None:
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([f"{folder}/{path}"]), pa.array([total])], ["number", "file", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "number bigint, file string, n_tokens bigint")
    # One row per file, so a single task can add them up.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return saved(written, "token_files").select("number", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every text in the files.

    ``start`` counts the ids of all texts before it, and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place) as file:
                    for doc_ids, ids, sizes in read_sections(file):
                        ends = np.cumsum(sizes)
                        data = memoryview(ids.astype("<u4").tobytes())
                        sums = [crc32(data[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                        )
                        start += len(ids)

    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_to_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes token files to a new folder below ``spark.checkpoint.dir`` and returns what ``read_token_files`` finds there."""
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, new_work_folder(docs.sparkSession, "tokens")))
