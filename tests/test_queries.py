"""Queries over a folder of small tables, compared with rows worked out by hand.

All captures, decoded lines and page views are made up for the tests.
"""

from __future__ import annotations

import struct
from datetime import date, datetime, timedelta

import pytest

from test_pcap import arp_frame, ipv4_frame, pcap_file
from trafficlens.operators import packets as pkt
from trafficlens.operators import pageviews as ops
from trafficlens.plans import capture_jobs, capture_queries, pageview_queries
from trafficlens.sources import pcap

A, B, C = "10.0.0.1", "10.0.0.2", "10.0.0.3"
START = datetime(2024, 3, 1)


def fragment(more: bool, offset: int, payload: int) -> bytes:
    frame = bytearray(ipv4_frame(A, B, 17, payload=payload))
    frame[20:22] = struct.pack(">H", more << 13 | offset)
    return bytes(frame)


def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    long = ipv4_frame(A, C, 6, payload=100)
    ordered = bytearray(pcap_file([ipv4_frame(A, B, 6), ipv4_frame(B, A, 17), arp_frame(1, A, C)]))
    # The second record gets a time before that of the first.
    second = 24 + 16 + len(ipv4_frame(A, B, 6))
    ordered[second : second + 4] = struct.pack("<I", 1709251200 - 5)
    captures = {
        "/c/a.pcap": bytes(ordered),
        "/c/b.pcap": pcap_file([long, fragment(True, 0, 8), fragment(False, 3, 20)], snaplen=60),
        "/c/bad.pcap": b"?" * 40,
        "/c/empty.pcap": b"",
    }
    files = [(path, START, len(content), bytearray(content)) for path, content in captures.items()]
    spark.createDataFrame(files, "path string, modification_time timestamp, length bigint, content binary").write.parquet(f"{root}/capture_files.parquet")
    dumps = [
        ("t", 1, f"IP proto TCP (6) {A}.80 > {B}.443"), ("t", 1, f"IP proto TCP (6) {A}.80 > {B}.443"), ("t", 2, "ICMPv6 and udp"),
        ("u", 1, f"{C} alone"), ("v", 4, "UDP without addresses"),
    ]
    spark.createDataFrame(dumps, "capture string, line_no bigint, text string").write.parquet(f"{root}/capture_dumps.parquet")
    lines = [f"en.wiki T{n % 40} {n} desktop {n} A{n}" for n in range(1, 201)] + ["de.wiki X 1 desktop 7 A7", "bad"]
    spark.createDataFrame([("pageviews-20240301-user.bz2", line) for line in lines], "file_name string, line string").write.parquet(f"{root}/pageview_lines.parquet")
    documents = [(1, f"from {A} to 999.1.1.1"), (2, None), (3, "none")]
    spark.createDataFrame(documents, "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    return str(root)


def test_capture_listing(spark, folder):
    assert _rows(capture_queries.capture_files_list(spark, folder)) == [("/c/a.pcap",), ("/c/b.pcap",), ("/c/bad.pcap",), ("/c/empty.pcap",)]
    nothing = spark.createDataFrame([], "path string")
    assert pcap.list_captures(nothing).count() == 0
    with pytest.raises(pcap.CaptureDecodeError, match="no capture files"):
        pcap.list_captures(nothing, "strict")


def test_sets_and_pairs_of_decoded_text(spark, folder):
    sets = {r.capture: r for r in capture_queries.capture_value_sets(spark, folder).collect()}
    found = {name: (r.ips, r.protocols) for name, r in sets.items()}
    assert found == {"t": ([A, B], ["ICMP", "TCP"]), "u": ([C], []), "v": ([], ["UDP"])}
    arrays = {r.capture: sorted(map(tuple, r.pairs)) for r in capture_queries.capture_pair_arrays(spark, folder).collect()}
    pairs = [(A, "ICMP"), (A, "TCP"), (B, "ICMP"), (B, "TCP")]
    assert arrays == {"t": pairs, "u": [], "v": []}
    assert _rows(capture_queries.ip_protocol_flatten(spark, folder)) == [("t", *pair) for pair in pairs]


def test_preview_and_reports(spark, folder, capsys):
    assert [r.ip for r in capture_queries.report_preview(spark, folder).collect()] == [A, B]
    text = capture_jobs.capture_text_report_job(spark, folder, show=False)
    assert _rows(text) == [(1, "ICMP", 2), (2, "TCP", 2)]
    binary = capture_jobs.capture_report_job(spark, folder, show=False)
    # One capture has three addresses, the other the same ones; both show TCP and UDP.
    assert _rows(binary) == [(1, "TCP", 6), (2, "UDP", 6)]


def test_capture_statistics(spark, folder):
    spans = _rows(capture_queries.capture_time_span(spark, folder))
    assert spans == [
        ("/c/a.pcap", 3, START - timedelta(seconds=5) + timedelta(microseconds=1), START + timedelta(seconds=2, microseconds=2), 1),
        ("/c/b.pcap", 3, START, START + timedelta(seconds=2, microseconds=2), 0),
    ]
    sizes = [len(frame) for frame in (ipv4_frame(A, C, 6, payload=100), fragment(True, 0, 8), fragment(False, 3, 20))]
    own = [len(frame) for frame in (ipv4_frame(A, B, 6), ipv4_frame(B, A, 17), arp_frame(1, A, C))]
    cut = [min(size, 60) for size in sizes]
    assert _rows(capture_queries.truncated_frame_stats(spark, folder)) == [
        ("/c/a.pcap", 65535, 1, 3, 0, sum(own), sum(own)),
        ("/c/b.pcap", 60, 1, 3, sum(size > 60 for size in sizes), sum(cut), sum(sizes)),
    ]
    histogram = {(r.link_type, r.bucket): (r.packets, r.truncated) for r in capture_queries.frame_size_histogram(spark, folder).collect()}
    buckets = [size // 64 * 64 for size in own + sizes]
    assert histogram == {(1, b): (buckets.count(b), sum(size > 60 and size // 64 * 64 == b for size in sizes)) for b in set(buckets)}


def test_fragments(spark, folder):
    (row,) = capture_queries.ipv4_fragment_groups(spark, folder).collect()
    assert (row.src_ip, row.dst_ip, row.ip_proto, row.fragments, row.has_first, row.has_last) == (A, B, 17, 2, True, True)
    assert row.payload_bytes == (8 + 8) + (8 + 20)


def test_addresses_on_both_sides(spark, folder):
    assert _rows(capture_queries.distinct_ips_per_capture(spark, folder)) == sorted(
        [("/c/a.pcap", 2, None), ("/c/b.pcap", 3, None), ("/c/bad.pcap", 0, None), ("/c/empty.pcap", 0, None), ("t", None, 2), ("u", None, 1), ("v", None, 0)], key=repr
    )
    mentions = [tuple(r) for r in pageview_queries.document_ip_mentions(spark, folder).collect()]
    assert all(row[0] == 1 for row in mentions) and A in str(mentions)


def test_estimates(spark, folder):
    assert capture_queries.approx_distinct_ip_count(spark, folder).first()[0] == 2
    articles = {r.wiki_code: (r.articles_estimate, r.records) for r in pageview_queries.approx_article_counts(spark, folder).collect()}
    assert articles["de.wiki"] == (1, 1) and articles["en.wiki"] == (pytest.approx(40, rel=0.05), 200)
    quantiles = {r.wiki_code: (r.records, r.p50, r.p99) for r in pageview_queries.approx_daily_total_quantiles(spark, folder).collect()}
    assert quantiles["de.wiki"] == (1, 7, 7)
    assert quantiles["en.wiki"] == (200, pytest.approx(100, abs=2), pytest.approx(198, abs=2))


def test_frequent_talkers(spark):
    frames = [ipv4_frame(A, f"10.1.{n // 250}.{n % 250}", 6) for n in range(1500)] + [ipv4_frame(B, B, 6)] * 20 + [ipv4_frame(C, A, 6)] * 5
    captures = spark.createDataFrame([("a", bytearray(pcap_file(frames)))], "path string, content binary")
    found = {r.ip: r.packets_estimate for r in pkt.approx_top_talkers(pcap.read_packets(captures)).collect()}
    assert found == {A: pytest.approx(1505, abs=1.5), B: pytest.approx(20, abs=1.5)}


def test_trending_articles(spark):
    first = date(2024, 3, 1)
    views = {("x", "A"): [7] * 7 + [8, 1], ("x", "B"): [0] * 7 + [1, None], ("x", "C"): [None] * 7 + [2, 2], ("y", "D"): [-70] + [None] * 8, ("x", "E"): [9] * 9}
    rows = [(first + timedelta(day), *article, number) for article, days in views.items() for day, number in enumerate(days) if number is not None]
    # Two records of one article on a date, and a date after a gap.
    rows += [(first + timedelta(7), "x", "C", 3), (first + timedelta(20), "x", "A", 500)]
    table = spark.createDataFrame(rows, "view_date date, wiki_code string, article_title string, daily_total int")
    found = [((r.view_date - first).days, r.wiki_code, r.rank, r.article_title, r.views, r.baseline, r.rise) for r in ops.trending_articles(table, k=2).collect()]
    assert sorted(found) == [
        (7, "x", 1, "C", 5, 0.0, 5.0), (7, "x", 2, "A", 8, 7.0, 1.0), (7, "y", 1, "D", 0, -10.0, 10.0),
        (8, "x", 1, "C", 2, pytest.approx(5 / 7), pytest.approx(9 / 7)),
    ]


def test_view_patterns(spark):
    day = "pageviews-20240301-user"
    lines = [
        (day, "x A 1 desktop 9 B60C60"), (day + "2", "x A 1 desktop 9 C60B60"),  # one record, delivered twice
        (day, "x A 2 mobile-web 9 A-5C40Y900"), (day, "x A 2 Desktop 9 A40"),
        (day, "x B 3 desktop 9 A50"), (day, "x B 3 desktop 8 A50"),
        (day, "y C 4 desktop 9 X100"), (day, "z D 5 desktop 9 A99"), ("undated", "x B 3 desktop 9 B5000"),
    ]
    found = ops.view_patterns(ops.parse_pageviews(spark.createDataFrame(lines, "file_name string, line string")))
    rows = {r.article_title: tuple(r)[3:] for r in found.collect()}
    # A's views: 40, 60 and 100 at hours 0 to 2. B has all of its 100 at hour 0.
    assert rows == {
        "A": (200, 2, 0.5, 0.6, pytest.approx(0.8)),
        "B": (100, 0, 1.0, 1.0, pytest.approx(0.8)),
        "C": (100, 23, 1.0, 1.0, None),
    }
    assert {(r.view_date, r.wiki_code) for r in found.collect()} == {(date(2024, 3, 1), "x"), (date(2024, 3, 1), "y")}
    assert found.limit(0).count() == ops.view_patterns(ops.parse_pageviews(spark.createDataFrame([], "file_name string, line string"))).count() == 0
