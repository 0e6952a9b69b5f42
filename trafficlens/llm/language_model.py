"""Scoring texts with a log-bilinear language model learned from the corpus.

The model predicts each token from the two before it: their vectors, each
turned by a matrix for its distance, are added up and compared with a vector
for every outcome. Outcomes are the most frequent words one by one, all other
words in classes by their last characters, and the end of a text. It is trained
with noise-contrastive estimation: told apart from outcomes drawn by frequency,
the true ones get scores that need no normalising while training. For scoring,
products of the whole parameter matrices give the exact normaliser of every
pair of preceding outcomes at once.

A word of a class has the class's probability times its share of the class's
training tokens, with one added to every count and one place kept for unseen
words. All counts cover all training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved
from trafficlens.llm.words import split_words, sum_by_text, text_slices

# Outcomes: the end of a text, single words, then classes of words.
END = 0
SINGLE_WORDS = 767
CLASSES = 768
OUTCOMES = 1 + SINGLE_WORDS + CLASSES
CLASS_CHARACTERS = 2
# The most words whose counts are sent to every task; all others are joined.
KNOWN_WORDS = 1 << 18

DIMENSIONS = 32
BATCH = 8192
NOISE = 64
RATE = 0.1
ROUNDS = 2


def _word_class(words: pa.Array) -> np.ndarray:
    """The class of each word, by a hash of its last characters."""
    ends = pc.utf8_slice_codeunits(words, start=-CLASS_CHARACTERS, stop=None).dictionary_encode()
    hashes = np.fromiter((crc32(w) for w in ends.dictionary.cast(pa.binary()).to_pylist()), np.int64, len(ends.dictionary))
    return (hashes % CLASSES)[ends.indices.to_numpy()]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, class, n)`` over all texts of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 32 << 20):
            words, _ = split_words(part.column("text"))
            counts = pc.value_counts(words)
            word, n = counts.field("values"), counts.field("counts")
            yield pa.RecordBatch.from_arrays([word, pa.array(_word_class(word).astype(np.int32)), n], ["word", "class", "n"])

    rows = docs.select("text").mapInArrow(run, "word string, class int, n bigint")
    return rows.groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, and totals over all words of the training texts."""

    words: pa.Array
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    def outcome_counts(self) -> np.ndarray:
        return np.concatenate(([self.texts], np.pad(self.counts[:SINGLE_WORDS], (0, SINGLE_WORDS - len(self.counts[:SINGLE_WORDS]))), self.class_tokens))


def read_vocabulary(counted: DataFrame, texts: int) -> Vocabulary:
    """Gathers at most ``KNOWN_WORDS`` words, all those above some count, and one row of totals per class."""
    size = F.floor(F.log2(F.col("n")) * 16).cast("int")
    sizes = counted.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect()
    room, least = KNOWN_WORDS, None
    for row in sizes:
        room -= row["words"]
        if room < 0:
            break
        least = row["size"]
    frequent = counted.where(size >= least if least is not None else F.lit(False)).select("word", "n").toArrow()
    order = np.lexsort((np.array(frequent["word"].to_pylist(), object), -frequent["n"].to_numpy())) if len(frequent) else np.zeros(0, int)
    frequent = frequent.take(pa.array(order)).combine_chunks()
    totals = counted.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    by_class = np.zeros((2, CLASSES), np.int64)
    by_class[:, totals["class"]] = totals[["n", "words"]].T
    tokens, distinct = int(by_class[0].sum()) + texts, int(by_class[1].sum()) + (texts > 0)
    words = frequent["word"].combine_chunks() if len(frequent) else pa.array([], pa.string())
    # Words that are outcomes themselves don't count in their classes.
    single = words[:SINGLE_WORDS]
    classes = _word_class(single) if len(single) else np.zeros(0, int)
    counts = frequent["n"].to_numpy().astype(np.int64)
    by_class[0] -= np.bincount(classes, counts[: len(single)], CLASSES).astype(np.int64)
    by_class[1] -= np.bincount(classes, minlength=CLASSES)
    return Vocabulary(words, counts, texts, tokens, distinct, by_class[0], by_class[1])


class Reading:
    """A batch of texts as outcomes, with a place in the vocabulary's words for each token (-1: not there)."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        words, offsets = split_words(texts)
        coded = words.dictionary_encode()
        self.distinct = coded.dictionary
        known = pc.fill_null(pc.index_in(self.distinct, value_set=vocabulary.words), -1).to_numpy().astype(np.int64)
        outcome = np.where((known >= 0) & (known < SINGLE_WORDS), known + 1, 1 + SINGLE_WORDS + _word_class(self.distinct))
        # One end after every text, and two before the first, so that each
        # text starts from the end of another.
        count = np.diff(offsets)
        self.offsets = offsets + np.arange(len(offsets))
        self.is_word = np.ones(self.offsets[-1], bool)
        self.is_word[self.offsets[1:] - 1] = False
        self.codes = coded.indices.to_numpy()
        self.known, self.counts = known, count
        self.outcomes = np.zeros(self.offsets[-1], np.int64)
        self.outcomes[self.is_word] = outcome[self.codes]

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The outcome before each token and the one before that; a text is preceded by ends only."""
        one = np.concatenate(([END], self.outcomes[:-1]))
        two = np.concatenate(([END, END], self.outcomes[:-2]))[: len(one)]
        two[one == END] = END
        return one, two


@dataclass
class Parameters:
    """Vectors of preceding outcomes, of outcomes to predict, a matrix for each distance, and constants."""

    before: np.ndarray
    after: np.ndarray
    turns: np.ndarray
    constants: np.ndarray

    @staticmethod
    def first(outcome_counts: np.ndarray) -> Parameters:
        """Small random vectors and constants that predict by frequency alone."""
        random = np.random.default_rng(0)
        shape = (OUTCOMES, DIMENSIONS)
        return Parameters(
            random.normal(0, 0.3, shape).astype(np.float32),
            random.normal(0, 0.1, shape).astype(np.float32),
            np.stack([np.eye(DIMENSIONS), 0.5 * np.eye(DIMENSIONS)]).astype(np.float32),
            np.log((outcome_counts + 1) / (outcome_counts + 1).sum()).astype(np.float32),
        )

    def arrays(self) -> list[np.ndarray]:
        return [self.before, self.after, self.turns, self.constants]

    def copy(self) -> Parameters:
        return Parameters(*[array.copy() for array in self.arrays()])

    def pack(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.arrays()])

    def unpack(self, flat: np.ndarray) -> Parameters:
        cuts = np.cumsum([array.size for array in self.arrays()])[:-1]
        parts = np.split(flat.astype(np.float32), cuts)
        return Parameters(*[part.reshape(array.shape) for part, array in zip(parts, self.arrays())])


def _add_rows(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, and the sum of the rows of each."""
    order = np.argsort(places.astype(np.uint16), kind="stable")
    sorted_places = places[order]
    starts = np.concatenate(([0], np.flatnonzero(np.diff(sorted_places)) + 1))
    return sorted_places[starts], np.add.reduceat(rows[order], starts)


class Trainer:
    """Noise-contrastive training of one copy of the parameters."""

    def __init__(self, start: Parameters, outcome_counts: np.ndarray):
        self.model = start.copy()
        self.noise = (outcome_counts + 1) / (outcome_counts + 1).sum()
        # A drawn outcome stands for NOISE ones that compete with every true one.
        self.log_noise = np.log(self.noise * NOISE).astype(np.float32)
        self.cumulated = np.cumsum(self.noise)
        self.random = np.random.default_rng(1)
        self.squares = [np.full(a.shape[:1] if a.ndim == 2 else a.shape, 1e-3, np.float32) for a in start.arrays()]

    def _step(self, which: int, places: np.ndarray | slice, gradient: np.ndarray) -> None:
        """A step for the given rows, the shorter the more they have moved before."""
        target, squares = self.model.arrays()[which], self.squares[which]
        squares[places] += (gradient**2).mean(axis=1) if squares.ndim < gradient.ndim else gradient**2
        pace = RATE / np.sqrt(squares[places])
        target[places] += gradient * (pace[:, None] if pace.ndim < gradient.ndim else pace)

    def learn(self, one: np.ndarray, two: np.ndarray, true: np.ndarray) -> None:
        m = self.model
        drawn = np.searchsorted(self.cumulated, self.random.random(NOISE)).clip(max=OUTCOMES - 1)
        first, second = m.before[one], m.before[two]
        expected = first @ m.turns[0] + second @ m.turns[1]
        after, others = m.after[true], m.after[drawn]
        true_score = np.einsum("ij,ij->i", expected, after) + m.constants[true] - self.log_noise[true]
        drawn_score = expected @ others.T + (m.constants[drawn] - self.log_noise[drawn])
        pull = 1 / (1 + np.exp(np.clip(true_score, -30, 30)))
        push = 1 / (1 + np.exp(-np.clip(drawn_score, -30, 30)))
        scale = np.float32(1 / len(true))
        pull, push = pull * scale, push * scale

        to_expected = pull[:, None] * after - push @ others
        places, rows = _add_rows(
            np.concatenate([true, drawn]), np.concatenate([pull[:, None] * expected, -push.T @ expected])
        )
        constant_places, constant_rows = _add_rows(
            np.concatenate([true, drawn]), np.concatenate([pull, -push.sum(axis=0)])[:, None]
        )
        context_places, context_rows = _add_rows(
            np.concatenate([one, two]), np.concatenate([to_expected @ m.turns[0].T, to_expected @ m.turns[1].T])
        )
        turns = np.stack([first.T @ to_expected, second.T @ to_expected])
        self._step(0, context_places, context_rows)
        self._step(1, places, rows)
        self._step(2, slice(None), turns)
        self._step(3, constant_places, constant_rows[:, 0])


def train(docs: DataFrame, vocabulary: Vocabulary) -> Parameters:
    """One pass over all texts, in rounds over parts of them.

    In a round, every task trains its own copy on its texts; the copies are
    averaged by their tokens before the next round.
    """
    spark = docs.sparkSession
    counts = vocabulary.outcome_counts()
    model = Parameters.first(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    blocks = 16
    for turn in range(ROUNDS if vocabulary.texts else 0):
        start = spark.sparkContext.broadcast(model)

        def run(batches: Iterable[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            trainer, tokens = Trainer(start.value, counts), 0
            for part in text_slices(batches, "text"):
                reading = Reading(part.column("text"), shared.value)
                one, two = reading.contexts()
                order = trainer.random.permutation(len(one))
                for begin in range(0, len(order), BATCH):
                    chosen = order[begin : begin + BATCH]
                    trainer.learn(one[chosen], two[chosen], reading.outcomes[chosen])
                tokens += len(one)
            if tokens:
                parts = np.array_split(trainer.model.pack(), blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(blocks), pa.int32()), pa.array([tokens] * blocks), pa.array([p.tobytes() for p in parts])],
                    ["block", "tokens", "values"],
                )

        def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            weights: dict[int, int] = {}
            for batch in batches:
                for block, tokens, values in zip(*[column.to_pylist() for column in batch.columns]):
                    added = np.frombuffer(values, np.float32).astype(np.float64) * tokens
                    sums[block] = sums[block] + added if block in sums else added
                    weights[block] = weights.get(block, 0) + tokens
            rows = [pa.array(list(sums), pa.int32()), pa.array(list(weights.values()), pa.int64()), pa.array([(sums[b] / weights[b]).astype(np.float32).tobytes() for b in sums], pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, ["block", "tokens", "values"])

        schema = "block int, tokens bigint, values binary"
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        copies = part.mapInArrow(run, schema).repartition(blocks, "block")
        rows = sorted(copies.mapInArrow(average, schema).collect())
        if rows:
            model = model.unpack(np.concatenate([np.frombuffer(row["values"], np.float32) for row in rows]))
    return model


class Scorer:
    """Log10 probabilities of outcomes after any pair of outcomes."""

    def __init__(self, model: Parameters):
        self.near, self.far = [(model.before @ turn @ model.after.T).astype(np.float32) for turn in model.turns]
        # Keeps the exponentials in range; a shift per preceding outcome cancels out below.
        shifts = [table.max(axis=1, keepdims=True) for table in (self.near, self.far)]
        self.near, self.far = self.near - shifts[0], self.far - shifts[1]
        self.constants = model.constants
        products = (np.exp(self.near) * np.exp(model.constants)) @ np.exp(self.far).T
        self.normalisers = np.log(products)

    def log10(self, one: np.ndarray, two: np.ndarray, outcome: np.ndarray) -> np.ndarray:
        score = self.near[one, outcome] + self.far[two, outcome] + self.constants[outcome] - self.normalisers[one, two]
        return score / np.float32(np.log(10))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts by a model of the texts for which ``held_out`` is false.

    Tokens are a text's lower-case words and one end. Returns, per row of
    ``docs``: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens`` (all training tokens), ``base_score`` (by
    single-token frequencies with one added to each count) and ``score`` (by
    the model). Null and empty texts consist of an end. Rows may repeat and
    ``doc_id`` may be null; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), held_out.alias("held_out")
    )
    training = rows.where(~F.col("held_out"))
    counted = saved(count_words(training), "word_counts")
    vocabulary = read_vocabulary(counted, training.count())
    model = train(training, vocabulary)
    spark = docs.sparkSession
    shared, shared_model = spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, scorer = shared.value, Scorer(shared_model.value)
        class_room = np.log10(vocabulary.class_tokens + vocabulary.class_distinct + 1.0)
        seen = np.log10(vocabulary.counts + 1.0)
        for number, part in enumerate(text_slices(batches, "text")):
            reading = Reading(part.column("text"), vocabulary)
            one, two = reading.contexts()
            score = sum_by_text(scorer.log10(one, two, reading.outcomes).astype(np.float64), reading.offsets)
            place = reading.known[reading.codes]
            words = np.concatenate(([0], np.cumsum(reading.counts)))
            frequent = np.where(place >= 0, seen[place] if len(seen) else 0.0, 0.0)
            in_class = reading.outcomes[reading.is_word] - 1 - SINGLE_WORDS
            share = np.where(in_class >= 0, frequent - class_room[in_class], 0.0)

            # Words without a broadcast count leave with their text's number, to be joined.
            owner = np.repeat(np.arange(len(part)), reading.counts)
            rare = np.flatnonzero(place < 0)
            pairs, times = np.unique(owner[rare] * len(reading.distinct) + reading.codes[rare], return_counts=True)
            rare_owner, rare_word = np.divmod(pairs, max(len(reading.distinct), 1))
            first = np.ones(len(pairs), bool)
            first[1:] = rare_owner[1:] != rare_owner[:-1]
            without = np.setdiff1d(np.arange(len(part)), rare_owner)
            # A text without such words sends a word that no text can hold.
            filler = pa.array([f" {i}" for i in without], pa.string())
            text_row = np.concatenate([rare_owner, without])
            leads = np.concatenate([first, np.ones(len(without), bool)])

            def once(values: np.ndarray) -> pa.Array:
                return pa.array(np.where(leads, values[text_row], 0))

            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text_row)),
                    part.column("held_out").take(pa.array(text_row)),
                    part.column("row").take(pa.array(text_row)),
                    pa.concat_arrays([reading.distinct.take(pa.array(rare_word)), filler]),
                    pa.array(np.concatenate([times, np.zeros(len(without), np.int64)])),
                    once(reading.counts + 1),
                    once(sum_by_text(place >= 0, words) + (vocabulary.texts > 0)),
                    once(sum_by_text(frequent, words) + np.log10(vocabulary.texts + 1.0)),
                    once(score + sum_by_text(share, words)),
                ],
                ["doc_id", "held_out", "row", "word", "times", "n_tokens", "n_known", "base", "score"],
            )

    schema = (
        "doc_id bigint, held_out boolean, row bigint, word string, times bigint, "
        "n_tokens bigint, n_known bigint, base double, score double"
    )
    # Numbers the rows within this plan only, so that repeated ids stay apart.
    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, schema)
    found = F.col("times") * F.log10(F.coalesce(F.col("n"), F.lit(0)) + 1)
    return (
        parts.join(counted.select("word", "n"), "word", "left")
        .groupBy("row", "doc_id", "held_out")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
            (F.sum("base") + F.sum(found)).alias("_base"),
            (F.sum("score") + F.sum(found)).alias("score"),
        )
        .select(
            "doc_id", "held_out", "n_tokens", "n_known",
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (F.col("_base") - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
            "score",
        )
    )
