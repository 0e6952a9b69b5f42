"""Operators on documents: fingerprints, quality, mixing, encoding and scores."""

from __future__ import annotations

import math
import os
import random
import subprocess
import sys
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from trafficlens.llm import language_model, mixing, quality, sentencepiece_codec, simhash, simple8b, token_files

DOCS = "doc_id bigint, text string, lang string, source string, fp string, task int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, an exact and a near copy, odd white space, a very long one, marks of special tokens."""
    words = "the old house of a small town was sold and it is now on sale for all that like to see it".split()
    draw = random.Random(1)
    prose = [" ".join(draw.choices(words, k=40)) + "." for _ in range(30)]
    return [*prose, prose[0], prose[1] + " Now", None, "", " \t\n", "One", "Äé́ ΣΑΣ x y\x1cz", "ABDİ. İ!ı. x", "<|endoftext|> A.<|ENDOFTEXT|>, b's 'S %$ 12.5!", "long text " * 30000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "s", "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no number", None, None, None, None), rows[3]], DOCS).repartition(3).persist()


def _print(text, size):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    prints = {i: _print(text, 4) for i, text in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    for i, r in found.items():
        reached, ends = {i}, [i]
        while ends:
            here = ends.pop()
            new = {j for j in prints if (prints[j] ^ prints[here]).bit_count() <= 4} - reached
            reached |= new
            ends += new
        assert r.component_id == min(reached)


def test_covering_masks_miss_no_pair():
    masks, draw = simhash.covering_masks(4), random.Random(2)
    for _ in range(3000):
        changed = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & changed for mask in masks)


def test_quality_tells_prose_from_junk(spark):
    draw = random.Random(5)
    prose = "the of a is and for river stone garden letter, window. train paper light. morning village teacher bridge winter, market".split()
    good = [" ".join(draw.choices(prose, k=50)) for _ in range(150)]
    junk = [" ".join(draw.choices(["@@##", "XKCD", "{}", "==>", "BUY!!", "$$$", "77%"], k=50)) for _ in range(50)]
    table = spark.createDataFrame([*enumerate(good + junk), (999, None), (998, "")], "doc_id bigint, text string")
    found = {r.doc_id: r.accepted for r in quality.classify(table, quality.fit(table)).collect()}
    assert sum(found[i] for i in range(150)) >= 148
    assert sum(found[i] for i in range(150, 200)) <= 2
    assert found[999] == found[998]


def test_mixture_redistributes_among_siblings(spark):
    rows = [(f"{source}{i}", "ten words are in every text of this small table", source) for source, n in (("a1", 10), ("a2", 100), ("b1", 100)) for i in range(n)]
    table = spark.createDataFrame([*rows, ("n", None, None)], "doc_id string, text string, source string")
    levels = {"domain": F.substring("source", 1, 1), "source": F.col("source")}
    taken = Counter(r.source for r in mixing.mix(table, levels, {}, budget_share=0.5).collect())
    # Half of 210 texts: a and b get 52.5 each, and a2 what a1 lacks.
    assert taken["a1"] == 10 and taken["a2"] in (42, 43) and taken["b1"] in (52, 53)
    assert mixing.mix(table.limit(0), levels, {}, budget_share=0.5).count() == 0
    # Without a1, the domain a has 100 texts for its half of 126, and b takes 63.
    some = Counter(r.source for r in mixing.mix(table, levels, {("a", "a1"): 0}, budget_share=0.6).collect())
    assert some["a1"] == 0 and some["a2"] in (63, 64) and some["b1"] in (63, 64)
    scarce = Counter(r.source for r in mixing.mix(table, levels, {("a", "a2"): 0}, budget_share=0.5).collect())
    assert scarce["a1"] == 10 and scarce["a2"] == 0 and scarce["b1"] in (95, 96)


def _plain_shares(supplies, weights, budget):
    """Budgets of a family, filled step by step until nobody can take more."""
    taken = dict.fromkeys(supplies, 0.0)
    while budget > 1e-9 and (hungry := [c for c in supplies if weights[c] and taken[c] < supplies[c] - 1e-9]):
        unit = min(budget / sum(weights[c] for c in hungry), *((supplies[c] - taken[c]) / weights[c] for c in hungry))
        for child in hungry:
            taken[child] += unit * weights[child]
        budget -= unit * sum(weights[c] for c in hungry)
    return taken


def test_budgets_match_plain_sharing(spark):
    draw = random.Random(9)
    for _ in range(4):
        leaves = {(d, s): float(draw.choice([0, 5, 40, 200])) for d in "abc" for s in "xyz"}
        weights = {(d,): draw.choice([0, 1, 3]) for d in "ab"} | {key: draw.choice([0, 1, 2]) for key in leaves if draw.random() < 0.6}
        table = spark.createDataFrame([(*key, supply) for key, supply in leaves.items()], "d string, s string, supply double")
        found = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(table, ["d", "s"], weights, 0.5).collect()}
        usable = {key: supply for key, supply in leaves.items() if weights.get(key, 1)}
        domains = {d: sum(v for key, v in usable.items() if key[0] == d) for d in "abc"}
        top = _plain_shares(domains, {d: weights.get((d,), 1) for d in "abc"}, sum(leaves.values()) / 2)
        for d in "abc":
            own = {key: v for key, v in usable.items() if key[0] == d}
            for key, budget in _plain_shares(own, {key: weights.get(key, 1) for key in own}, top[d]).items():
                assert found.get(key, 0.0) == pytest.approx(budget, abs=1e-6)


def test_tokenizers_start_no_threads():
    script = """
import os
from tokenizers import Tokenizer, models
from trafficlens.llm.chunks import ChunkIds
tokenizer = Tokenizer(models.WordLevel({"a": 0}, "a"))
before = len(os.listdir("/proc/self/task"))
ChunkIds(lambda chunks: [found.ids for found in tokenizer.encode_batch_fast(chunks)]).ids_of([str(i) for i in range(5000)])
print(len(os.listdir("/proc/self/task")) - before)
"""
    settings = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    found = subprocess.run([sys.executable, "-c", script], env=settings | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, check=True)
    assert found.stdout.split() == ["0"]


def test_sentencepiece_parity_and_round_trip(docs, texts):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(docs, model)
    original = SentencePieceProcessor(model_file=model)
    for row in encoded.where("doc_id is not null").collect():
        assert row.ids == original.encode(texts[row.doc_id] or "")
        assert row.differing == 0
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_documents(encoded, model).collect()}
    assert all(decoded[i] == (text or "") for i, text in enumerate(texts))


@pytest.mark.parametrize("clean", [False, True])
def test_unigram_models_give_the_ids_of_the_original(tmp_path, clean):
    """A vocabulary made up for the test, in which many splits have equal scores."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", clean
    pieces = ["\u2581", "\u2581a", "a", "b", "ab", "ba", "*", "**", "***", "\u2581*", ".", "..", "\u2581the", "the", "t", "h", "e"]
    for number, piece in enumerate(["<unk>", "<s>", "</s>", *pieces]):
        kind = [2, 3, 3][number] if number < 3 else 1
        model.pieces.add(piece=piece, type=kind, score=0.0 if number < 3 else -1.1 * len(piece) - 0.3)
    file = tmp_path / "made_up.model"
    file.write_bytes(model.SerializeToString())
    draw = random.Random(6)
    texts = ["".join(draw.choices(["a", "b", "*", "**", ".", " ", "the", "x", "\n"], k=draw.randrange(25))) for _ in range(400)]
    ids, starts, _, _ = sentencepiece_codec.PieceCodec(str(file)).encode(pa.array([*texts, None, "\1\2 a"]))
    expected = SentencePieceProcessor(model_file=str(file)).encode([*texts, "", "\1\2 a"])
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
def test_simple8b_round_trip(size):
    draw = np.random.default_rng(size)
    for ids in (draw.integers(0, 50000, size), 2.0 ** draw.uniform(0, 63.9, size), np.zeros(size), np.full(size, 2**64 - 1, np.uint64)):
        ids = ids.astype(np.uint64)
        packed = simple8b.pack(ids)
        assert (simple8b.unpack(packed) == ids).all()
        assert (simple8b.unpack(packed, 250, 600) == ids[250:600]).all()


def test_token_files(docs, texts):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = sorted(token_files.tokenize_to_files(docs, file, end_id=1).collect(), key=lambda r: r.start)
    assert found[0].doc_id is None
    assert [r.doc_id for r in found[1:]] == sorted([*range(len(texts)), 3])
    start = 0
    for row in found:
        text = texts[row.doc_id] if row.doc_id is not None else "no number"
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.tokenize_to_files(docs.limit(0), file, end_id=1).count() == 0


def test_probabilities_add_up_to_one():
    draw = np.random.default_rng(4)
    model = language_model.Parameters.first(draw.integers(0, 1000, language_model.OUTCOMES))
    scorer, every = language_model.Scorer(model), np.arange(language_model.OUTCOMES)
    for one, two in draw.integers(0, language_model.OUTCOMES, (20, 2)):
        found = scorer.log10(np.full(len(every), one), np.full(len(every), two), every)
        assert (10.0**found).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_scores(docs, texts):
    held_out = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    found = [r for r in language_model.score_documents(docs, held_out).collect() if r.doc_id is not None]
    assert len(found) == len(texts) + 1

    def tokens(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [None]

    training = [text for i, text in enumerate(texts) if i % 3] + ["no number"]
    counts = Counter(token for text in training for token in tokens(text))
    total = sum(counts.values())
    for row in found:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
