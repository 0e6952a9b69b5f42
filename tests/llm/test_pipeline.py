"""Each stage of the corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _doc string, task int"
PROSE = "the of a is and for river stone garden letter, window. train paper light. morning village teacher bridge winter, market".split()


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    good = [" ".join(draw.choices(PROSE, k=60)) for _ in range(120)]
    junk = [" ".join(draw.choices(["@@##", "XKCD", "{}", "==>", "BUY!!", "$$$", "77%"], k=60)) for _ in range(40)]
    rows = [(i, text, "en", f"src{i % 3}", len(text), "x", 1) for i, text in enumerate([*good, good[0], good[0] + " Now", *junk])]
    rows += [(900, None, None, None, None, None, None), (901, "", "de", "src1", 0, None, None), (902, PROSE[0] + " long" * 40000, "en", "src1", None, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_poor_documents_go(spark, docs):
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & set(range(122))) >= 120 and len(ids & set(range(122, 162))) <= 1


def test_one_near_duplicate_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len({0, 120} & ids) == 1 and len(ids & set(range(1, 120))) >= 117


def test_mixture_and_token_ids(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert 0 < mixed.count() <= docs.count()
    encoded = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert encoded[900].n_tokens == encoded[901].n_tokens == 0 and encoded[902].n_tokens > 40000


def test_stages_accept_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
