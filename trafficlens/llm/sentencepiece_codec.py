"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is read once per Python worker and rebuilt as a tokenizer of
the faster library: its normaliser, the marker that stands for spaces, its
pieces with their scores, and the bytes that stand for unknown characters.
Every distinct chunk of text is also encoded by the sentencepiece library, to
verify that both agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from trafficlens.llm.chunks import ChunkIds, pick_runs
from trafficlens.llm.words import strings, sum_by_text, text_slices

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4
# Put where a text is cut; texts that hold it already are cut another way.
CUT = "\1\2"


def rebuild(model: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """The model's pieces as a tokenizer for chunks that bring their leading spaces with them."""
    trainer, pieces = model.trainer_spec, list(model.pieces)
    vocabulary = {piece.piece: number for number, piece in enumerate(pieces)}
    unknown = next(number for number, piece in enumerate(pieces) if piece.type == UNKNOWN)
    if trainer.model_type == trainer.UNIGRAM:
        scored = [(piece.piece, piece.score) for piece in pieces]
        result = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=trainer.byte_fallback))
    elif trainer.model_type == trainer.BPE:
        usable = {piece.piece for piece in pieces if piece.type in (NORMAL, USER_DEFINED)}
        # Any two pieces that form a third may be joined, those of the best score first.
        merges = [
            (piece.piece[:cut], piece.piece[cut:])
            for piece in sorted(pieces, key=lambda p: -p.score)
            if piece.piece in usable
            for cut in range(1, len(piece.piece))
            if piece.piece[:cut] in usable and piece.piece[cut:] in usable
        ]
        result = Tokenizer(
            models.BPE(vocabulary, merges, unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        )
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    result.normalizer = normalizers.Replace(" ", SPACE)
    result.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return result


def text_normalizer(spec: sentencepiece_model_pb2.NormalizerSpec) -> normalizers.Normalizer | None:
    """The character rules and white-space clean-up of the model, without the leading space."""
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex(r"\A | \z"), "")]
    return normalizers.Sequence(steps) if steps else None


class PieceCodec:
    """Encodes and decodes batches of texts with one model file.

    Texts are cut before each run of spaces, and every distinct chunk is
    encoded once, by both libraries. With a unigram model they may choose
    differently between splits of equal score, as they add up a text's scores
    in different precision. So its texts stay whole. Where the libraries differ,
    the original's choice counts, and the difference is reported.
    """

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.normalizer = text_normalizer(model.normalizer_spec)
        self.tokenizer = rebuild(model)
        self.original = SentencePieceProcessor(model_file=model_file)
        # Pieces that hold a space after another character could span two words.
        self.whole = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM or any(re.search(f"[^{SPACE}]{SPACE}", piece.piece) for piece in model.pieces)
        self.lossy: set[str] = set()
        self.differing: set[str] = set()
        self.cache = ChunkIds(self._encode_chunks, limit=3 << 18)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        # The original puts the first space there itself and drops it from an empty text.
        checked = [i for i, chunk in enumerate(chunks) if len(chunk) > 1 and chunk.startswith(self.prefix)]
        expected = self.original.encode([chunks[i][len(self.prefix) :] for i in checked], num_threads=1)
        for i, ids in zip(checked, expected):
            if found[i] != ids and self._keeps_spaces(chunks[i]):
                self.differing.add(chunks[i])
                found[i] = ids
        decoded = self.tokenizer.decode_batch(found, skip_special_tokens=False)
        self.lossy.update(chunk for chunk, text in zip(chunks, decoded) if text != chunk)
        return found

    def _keeps_spaces(self, chunk: str) -> bool:
        """False if the original would take spaces off the chunk that lie within the text."""
        return self.normalizer is None or self.normalizer.normalize_str(chunk[len(self.prefix) :]) == chunk[len(self.prefix) :]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts' chunks in order, dictionary-coded, and where each text's begin. Empty texts have none."""
        filled = pc.greater(pc.binary_length(texts), 0)
        texts = pc.if_else(filled, pc.binary_join_element_wise(self.prefix, texts, ""), texts)
        if self.whole:
            lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        elif pc.any(pc.match_substring(texts, CUT)).as_py():
            lists = pa.array([re.findall(" +[^ ]*|[^ ]+", text) for text in strings(texts)], pa.list_(pa.string()))
        else:
            lists = pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", f"\\1{CUT} "), CUT)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        used = np.repeat(filled.to_numpy(zero_copy_only=False), np.diff(bounds))
        before = np.concatenate(([0], np.cumsum(used)))
        return pa.DictionaryArray.from_arrays(coded.indices.filter(pa.array(used)), coded.dictionary), before[bounds]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in order, where each text's begin, whether they decode to the text, and how many chunks differ.

        Empty texts have no ids. With a model that normalises characters, it
        is the normalised text that is decoded.
        """
        texts = pc.fill_null(texts, "")
        if self.whole:
            self.lossy, self.differing = set(), set()
            self.cache.forget()
        if self.normalizer is not None:
            texts = pa.array([self.normalizer.normalize_str(text) for text in strings(texts)], pa.string())
        coded, bounds = self._chunks(texts)
        distinct, place = strings(coded.dictionary), coded.indices.to_numpy()
        known, starts = self.cache.ids_of(distinct)
        ids, begins = pick_runs(known, starts, place)

        def count(chunks: set[str]) -> np.ndarray:
            return sum_by_text(np.fromiter(map(chunks.__contains__, distinct), bool, len(distinct))[place], bounds)

        return ids, begins[bounds], count(self.lossy) == 0, count(self.differing)

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts as the model saw them, after its normalisation."""
        return [text.removeprefix(self.prefix) for text in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]


@lru_cache(maxsize=2)
def _codec(file_name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(file_name))


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Sends the model file to the executors, which need not share the driver's folders."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return urlsplit(model_file).path.rpartition("/")[2]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored, differing)``, one row per row of ``docs``.

    ``ids`` are the text's token ids without start and end marks,
    ``restored`` tells whether decoding them gives the text back, and
    ``differing`` counts the chunks on which the two libraries disagree. Null and
    empty texts have no ids. Texts may have any length and ``doc_id`` may be
    null or repeated; other columns are ignored.
    """
    name = _shipped(docs, model_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for part in text_slices(batches, "text"):
            ids, starts, restored, differing = codec.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(starts)), lists, pa.array(restored), pa.array(differing)],
                ["doc_id", "n_tokens", "ids", "restored", "differing"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids array<int>, restored boolean, differing bigint")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; null ids give an empty text."""
    name = _shipped(encoded, model_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _codec(name).decode([ids or [] for ids in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")
