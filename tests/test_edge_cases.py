"""Positions at scale, odd header values, strict decoding and stored tables without rows."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.pageviews import wiki_daily_ranking
from trafficlens.operators.positions import with_position
from trafficlens.sources import pcap, text_sinks

HEADER = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)
FILES = "path string, content binary"


def test_positions_are_complete(spark):
    rows = spark.range(300_000, numPartitions=40).select(F.xxhash64("id").alias("key"))
    found = with_position(rows, [F.col("key")])
    assert found.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, 300_000, 300_000)


def test_codes_with_control_characters_read_back(spark, tmp_path):
    rows = [("a\rb", 1), ("c\td", 2)]
    text_sinks.write_totals(spark.createDataFrame(rows, "wiki_code string, total_views bigint"), f"{tmp_path}/totals")
    assert {(r.wiki_code, r.total_views) for r in text_sinks.read_totals(spark, f"{tmp_path}/totals").collect()} == set(rows)


def test_large_header_values(spark):
    # Deliberately odd captures made for the test: an original length and a link type of more than 31 bits.
    record = HEADER + struct.pack("<IIII", 1, 0, 4, 2**32 - 1) + b"abcd"
    other = HEADER[:20] + struct.pack("<I", 2**31 + 5)
    captures = spark.createDataFrame([("a", record), ("b", other)], FILES)
    packets = pcap.read_packets(captures, "permissive").select("capture", "original_len", "original_bytes")
    assert [tuple(r) for r in packets.collect()] == [("a", 2**31 - 1, 2**32 - 1)]
    headers = {(r.capture, r.status, r.link_type) for r in pcap.file_headers(captures).collect()}
    assert headers == {("a", "ok", 1), ("b", "unsupported", 2**31 - 1)}


@pytest.mark.parametrize("content", [b"", b"junk" * 9, HEADER + b"cut"])
def test_strict_decoding_fails_on_damage(spark, content):
    with pytest.raises(Exception, match="capture 'a' is"):
        pcap.decode(spark.createDataFrame([("a", content)], FILES), "strict").collect()


def test_share_of_a_day_without_views(spark):
    totals = spark.createDataFrame([("2024-03-01", "en", 0)], "view_date string, wiki_code string, total_views bigint")
    assert wiki_daily_ranking(totals).first().share is None
