"""From raw documents to token ids of a clean, mixed training corpus.

Each stage takes the session, the documents that the stage before has kept
and the folder of tables. All but the last return documents with the same
columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.llm import quality, queries, sentencepiece_codec, simhash
from trafficlens.llm.storage import saved
from trafficlens.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, accepts."""
    return quality.keep_accepted(docs, quality.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture, with no document taken twice."""
    return queries.mixed_sources(docs, max_epochs=1).drop("mix_epoch")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return sentencepiece_codec.encode_documents(docs, queries.sentencepiece_model())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents, each to what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
