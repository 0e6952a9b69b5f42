"""The operators applied to whole stored tables with production settings.

Every function takes a session and the folder of tables and returns a lazy
DataFrame; see ``trafficlens.sources.tables`` for the folder's layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import (
    embedding_duplicates,
    language_model,
    mixing,
    nearest_vectors,
    packing,
    quality,
    sentencepiece_codec,
    simhash,
    token_files,
    whitening,
)
from trafficlens.sources.tables import read_table

# Targets of the training mixture: curated sources get three times the share
# of the open crawl, and English half of either. Other nodes weigh the same as
# their siblings.
MIX_WEIGHTS = {("crawl",): 1, ("curated",): 3, ("crawl", "en"): 3, ("curated", "en"): 3}


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, by a model of those whose hashed id leaves no remainder of 2 by 7."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(read_table(spark, folder, "documents"), held_out)


def mixed_sources(docs: DataFrame, max_epochs: int) -> DataFrame:
    """Four fifths of all words, shared out by ``MIX_WEIGHTS``; ``src0`` is the open crawl."""
    levels = {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIX_WEIGHTS, budget_share=0.8, max_epochs=max_epochs, seed=1)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mixture; short sources may be used twice."""
    mixed = mixed_sources(read_table(spark, folder, "documents"), max_epochs=2)
    return mixed.select("doc_id", "lang", "source", "mix_epoch")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document with the SentencePiece model of the tokenizer folder."""
    return sentencepiece_codec.encode_documents(read_table(spark, folder, "documents"), sentencepiece_model())


def sentencepiece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality and a verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return quality.classify(docs, quality.fit(docs))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word-shingle fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.98 or more."""
    return embedding_duplicates.near_duplicates(read_table(spark, folder, "embeddings"), least_cosine=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest_vectors.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids in newly written token files; id 1 ends a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.tokenize_to_files(read_table(spark, folder, "documents"), tokenizer, end_id=1)


def packed_documents(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences; id 0 ends a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.encode_pieces(read_table(spark, folder, "documents"), tokenizer, end_id=0, capacity=capacity)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in the four whitened directions in which they vary most."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4)
