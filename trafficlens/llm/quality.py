"""Document quality learned from overlapping heuristic labellers.

Each labeller votes good, bad or nothing on a document from one simple
measure of its text. Expectation maximisation over the counts of all vote
patterns estimates how often each labeller is right. The posterior of a
document's votes then serves as a soft label, and a linear scorer over hashed
words and word shapes is trained on such labels, so that it also judges
documents on which the labellers say little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from trafficlens.llm.words import split_words, sum_by_text, text_slices

GOOD, SILENT, BAD = 1, 0, -1

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "das den der des die ein in ist mit nicht sie und von zu "
    "dans de des du en est et la le les pour que qui sur un une "
    "con del el en es la las los no para por que se un una y"
).split()

# Characters of ordinary prose besides letters, digits and white space.
PROSE_MARKS = b".,;:'\"()-?"


@dataclass(frozen=True)
class Labeller:
    """Votes by a measure: good within one range, bad outside another, nothing in between.

    A labeller that only looks for a fault has no range of good values.
    """

    measure: str
    bad_below: float
    bad_above: float
    good_from: float = 1.0
    good_to: float = 0.0


LABELLERS = (
    Labeller("odd_marks", 0.0, 0.05),
    Labeller("capitals", 0.0, 0.4),
    Labeller("repeated_neighbours", 0.0, 0.15),
    Labeller("distinct_words", 0.12, 1.0),
    Labeller("lone_marks", 0.0, 0.08),
    Labeller("function_words", 0.05, 0.6, 0.1, 0.5),
    Labeller("marked_words", 0.01, 0.5, 0.05, 0.35),
)

# A measure of so few words says little; labellers are silent below this.
MIN_WORDS = 8

HASH_BITS = 16
TRAINING_DOCUMENTS = 10_000


class Reading:
    """The words of a batch of texts: the distinct ones, each word's place among them, and each text's offset."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts, "")
        words, self.offsets = split_words(self.texts, lower=False)
        coded = words.dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.lowered = pc.ascii_lower(self.distinct)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.repeated = np.zeros(len(owner), bool)
        self.repeated[1:] = (self.codes[1:] == self.codes[:-1]) & (owner[1:] == owner[:-1])
        self.owner = owner

    def share(self, of_distinct: pa.Array) -> np.ndarray:
        """Share of each text's words that have the flag set and don't just repeat the word before."""
        flags = of_distinct.to_numpy(zero_copy_only=False)[self.codes] & ~self.repeated
        return sum_by_text(flags, self.offsets) / np.maximum(np.diff(self.offsets), 1)

    def measures(self) -> dict[str, np.ndarray]:
        """The labellers' measures for each text, and ``words``, its number of words."""
        spans = np.concatenate(([0], np.cumsum(pc.binary_length(self.texts).to_numpy(zero_copy_only=False), dtype=np.int64)))
        data = np.frombuffer(b"".join(self.texts.cast(pa.binary()).to_pylist()), np.uint8)
        capital, letter, odd = np.zeros((3, 256), bool)
        capital[65:91] = True
        letter[65:91] = letter[97:123] = letter[128:] = True
        odd[33:127] = True
        odd[48:58] = odd[65:91] = odd[97:123] = odd[list(PROSE_MARKS)] = False
        count = np.diff(self.offsets)
        kinds = np.unique(self.owner * (len(self.distinct) + 1) + self.codes) // (len(self.distinct) + 1)
        return {
            "words": count,
            "odd_marks": sum_by_text(odd[data], spans) / np.maximum(np.diff(spans), 1),
            "capitals": sum_by_text(capital[data], spans) / np.maximum(sum_by_text(letter[data], spans), 1),
            "repeated_neighbours": sum_by_text(self.repeated, self.offsets) / np.maximum(count, 1),
            "distinct_words": np.bincount(kinds, minlength=len(count)) / np.maximum(count, 1),
            "lone_marks": self.share(pc.match_substring_regex(self.distinct, r"^[!-/:-@\[-`{-~]+$")),
            "function_words": self.share(pc.is_in(self.lowered, pa.array(FUNCTION_WORDS))),
            "marked_words": self.share(pc.match_substring_regex(self.distinct, r"[.,;:?!]$")),
        }

    def votes(self) -> np.ndarray:
        """One row per text and one column per labeller."""
        measures = self.measures()
        result = np.full((len(self.texts), len(LABELLERS)), SILENT, np.int8)
        for column, labeller in enumerate(LABELLERS):
            value = measures[labeller.measure]
            result[(value >= labeller.good_from) & (value <= labeller.good_to), column] = GOOD
            result[(value < labeller.bad_below) | (value > labeller.bad_above), column] = BAD
        result[measures["words"] < MIN_WORDS] = SILENT
        return result

    def features(self) -> np.ndarray:
        """Hashed features of each word: itself in lower case, and the shape of its characters.

        A word that repeats the one before has a shape of its own.
        """
        shape = self.distinct
        for pattern, mark in ((r"\p{Lu}+", "A"), (r"\p{L}*\p{Ll}\p{L}*", "a"), (r"\p{N}+", "0")):
            shape = pc.replace_substring_regex(shape, pattern, mark)
        found = np.stack([_hashes(self.lowered), _hashes(shape) + (1 << HASH_BITS)], axis=1)[self.codes]
        found[self.repeated, 1] = 2 << HASH_BITS
        return found


def _hashes(words: pa.Array) -> np.ndarray:
    found = np.fromiter(map(crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words))
    return found & ((1 << HASH_BITS) - 1)


def pattern_numbers(given: np.ndarray) -> np.ndarray:
    """One number per row of votes: the votes as digits to base three."""
    return (given.astype(np.int64) + 1) @ 3 ** np.arange(given.shape[1])


def patterns() -> np.ndarray:
    """The votes behind every pattern number."""
    return np.arange(3 ** len(LABELLERS))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1


@dataclass(frozen=True)
class LabelModel:
    """The probability that a vote of each labeller is right, and the share of good documents."""

    accuracies: np.ndarray
    good_share: float

    def posterior(self, given: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good; silence says nothing."""
        logit = given @ np.log(self.accuracies / (1 - self.accuracies)) + np.log(self.good_share / (1 - self.good_share))
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


# What a labeller is taken for before any document is seen, and how much that
# counts, as a share of the votes it casts.
FIRST_ACCURACY, FIRST_WEIGHT = 0.9, 0.2


def fit_label_model(counts: np.ndarray, turns: int = 200) -> LabelModel:
    """Expectation maximisation over the number of documents of each vote pattern.

    The first accuracy tells the two classes apart: without it, calling
    every good document bad would explain the votes as well.
    """
    given = patterns()
    cast = np.maximum(counts @ np.abs(given), 1)
    model = LabelModel(np.full(len(LABELLERS), FIRST_ACCURACY), 0.8)
    for _ in range(turns):
        good = model.posterior(given)
        right = (good * counts) @ (given == GOOD) + ((1 - good) * counts) @ (given == BAD)
        accuracies = (right / cast + FIRST_WEIGHT * FIRST_ACCURACY) / (1 + FIRST_WEIGHT)
        model = LabelModel(np.clip(accuracies, 0.01, 0.99), float((good @ counts + 4) / (counts.sum() + 5)))
    return model


def fit_scorer(features: list[np.ndarray], labels: np.ndarray, turns: int = 10, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer over mean word features; the last one is the constant.

    ``features`` holds each document's hashed words, ``labels`` the
    probability that it is good.
    """
    weights = np.zeros((2 << HASH_BITS) + 2)
    squares = np.full(len(weights), 1e-8)
    order = np.random.default_rng(0)
    filled = [i for i, f in enumerate(features) if len(f)]
    for _ in range(turns if filled else 0):
        order.shuffle(filled)
        for start in range(0, len(filled), 256):
            chosen = filled[start : start + 256]
            sizes = np.array([features[i].size for i in chosen])
            columns = np.concatenate([features[i].ravel() for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), sizes)
            score = np.bincount(owner, weights[columns], len(chosen)) * (SCALE / sizes) + weights[-1]
            error = labels[chosen] - 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            touched, place = np.unique(columns, return_inverse=True)
            step = np.bincount(place, (error * SCALE / sizes)[owner]) / len(chosen) - 1e-6 * weights[touched]
            squares[touched] += step**2
            weights[touched] += rate * step / np.sqrt(squares[touched])
            weights[-1] += rate * error.mean() * 0.1
    return weights


# Word features are shares of a text's words; this brings their sums to the size of a logit.
SCALE = 10.0


def score_texts(reading: Reading, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is good; that of the constant alone for texts without words."""
    total = sum_by_text(weights[reading.features()].sum(axis=1), reading.offsets)
    score = total * SCALE / np.maximum(2 * np.diff(reading.offsets), 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def vote_patterns(docs: DataFrame) -> np.ndarray:
    """How many documents have each vote pattern; the patterns are a fixed, small number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(LABELLERS), np.int64)
        for part in text_slices(batches, "text"):
            counts += np.bincount(pattern_numbers(Reading(part.column("text")).votes()), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pattern", "n"])

    rows = docs.select("text").mapInArrow(run, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    result = np.zeros(3 ** len(LABELLERS), np.int64)
    for pattern, n in rows.collect():
        result[pattern] = n
    return result


def training_sample(docs: DataFrame, total: int, limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed words and votes of about ``limit`` documents picked by a hash of their text.

    Equal texts hash alike, so copies are picked or left together. All words
    of a sampled text are learned from.
    """
    share = min(1.0, limit / max(total, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            reading = Reading(part.column("text"))
            columns, picked = reading.features(), []
            for a, b in zip(reading.offsets[:-1], reading.offsets[1:]):
                picked.append(columns[a:b].astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(picked, pa.binary()), pa.array(pattern_numbers(reading.votes()))], ["words", "pattern"]
            )

    chosen = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.mapInArrow(run, "words binary, pattern bigint").limit(2 * limit).toArrow()
    words = [np.frombuffer(w, "<i4").reshape(-1, 2) for w in rows["words"].to_pylist()]
    return words, patterns()[rows["pattern"].to_numpy()]


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray


def fit(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learns from a column ``text`` alone.

    Vote patterns are counted over all documents. The scorer is fitted on
    about ``training_documents`` of them, which bounds what the driver holds.
    """
    counts = vote_patterns(docs)
    model = fit_label_model(counts)
    features, given = training_sample(docs, int(counts.sum()), training_documents)
    return QualityModel(model, fit_scorer(features, model.posterior(given)))


def text_quality(texts: pa.Array, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Quality of each text from scorer and votes together, and from the votes alone."""
    reading = Reading(texts)
    by_votes = model.labels.posterior(reading.votes())
    logit = (_logit(by_votes) + _logit(score_texts(reading, model.weights))) / 2
    return 1 / (1 + np.exp(-logit)), by_votes


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, quality, votes_quality, accepted)``, one row per row of ``docs``.

    ``quality`` is the mean log-odds of the scorer and of the labellers'
    votes as a probability, ``votes_quality`` that of the votes alone, and
    ``accepted`` tells whether ``quality`` reaches ``threshold``. On null,
    empty and very short texts the labellers are silent, so ``votes_quality`` is
    their prior; without words, the scorer has only its constant. Rows with equal
    texts get equal results, whatever their ``doc_id``, which may be null.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            quality, by_votes = text_quality(part.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(quality), pa.array(by_votes), pa.array(quality >= threshold)],
                ["doc_id", "quality", "votes_quality", "accepted"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, quality double, votes_quality double, accepted boolean")


def keep_accepted(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose quality reaches ``threshold``.

    Only texts go to Python and only verdicts come back. Null and empty texts
    are judged as in :func:`classify`.
    """

    @F.arrow_udf(BooleanType())
    def accepted(texts: pa.Array) -> pa.Array:
        parts = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        return pa.concat_arrays([pa.array(text_quality(part.column("text"), model)[0] >= threshold) for part in parts])

    return docs.where(accepted(F.col("text").cast("string")))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))
