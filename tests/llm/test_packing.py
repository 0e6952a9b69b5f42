"""Packed documents against the tokenizer's own ids. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trafficlens.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["word", "Big.", " ", "  ", "\n", "\t", " ", "　", "it's", "don't,", "x1,2.", "é", "İ.", "ß?!", "...", "漢字", "😀", "<|endoftext|>", "<|", "'s", "\x85", "\x1c", "́"]
    odd = ["".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(1500)]
    plain = [" ".join(draw.choices(["the", "House,", "was", "sold.", "12", "12,"], k=draw.randrange(1, 60))) for _ in range(300)]
    return [*odd, *plain, None, "", " ", "a ", "a  ", " a", "very long " * 5000]


def test_encoder_gives_the_ids_of_the_tokenizer(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, sizes = packing.SpacedEncoder(TOKENIZER, 0).encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_packed_sequences(spark, texts):
    rows = [(number, text, 1, 2) for number, text in enumerate(texts)] + [(None, "no number", 1, 2), (5, texts[5], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rank int, offset int").repartition(5)
    packed = packing.pack(packing.encode_pieces(docs, TOKENIZER, end_id=0, capacity=64), 64).persist()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length, row.ids))
        documents[row.doc_id].append((row.start, row.piece, row.length, row.ids))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for number, text, *_ in rows:
        own = sorted(documents[number])
        if number != 5:
            assert [piece for _, piece, *_ in own] == list(range(len(own)))
            assert {length for _, _, length, _ in own[1:]} <= {64}
            ids = np.frombuffer(b"".join(ids for *_, ids in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(documents[5]) == 2
    total = 0
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length, _ in sorted(parts))]
        assert ends[:-1] == [offset for offset, *_ in sorted(parts)] and ends[-1] <= 64
        total += ends[-1]
    assert len(sequences) <= -(-total // 64) + 1
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequence_ids(packed).collect()}
    assert whole == {number: b"".join(ids for *_, ids in sorted(parts)) for number, parts in sequences.items()}
    assert packing.pack(packing.encode_pieces(docs.limit(0), TOKENIZER, end_id=0, capacity=64), 64).count() == 0


def test_plan_places_every_piece_once():
    draw = np.random.default_rng(1)
    for capacity in (1, 7, 50):
        counts = np.concatenate(([0], draw.integers(0, 40, capacity) * draw.integers(0, 2, capacity)))
        used = defaultdict(int)
        plan = packing.plan_sequences(counts, capacity).tolist()
        for (length, rank, first, each, offset), following in zip(plan, [*plan[1:], [0] * 5]):
            end = following[1] if following[0] == length else counts[length]
            for place in range(end - rank):
                sequence = first + place // each
                assert used[sequence] == offset + place % each * length
                used[sequence] += length
        assert sum(used.values()) == counts @ np.arange(capacity + 1)
        assert max(used.values(), default=0) <= capacity
