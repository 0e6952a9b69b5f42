"""Loading files, dates and captures again: the new rows replace all that was stored for them.

Dump lines and captures are made up for the tests.
"""

from __future__ import annotations

import glob
import struct

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import packets as pkt
from trafficlens.operators import pageviews as ops
from trafficlens.plans import capture_jobs
from trafficlens.sources import pcap

FIRST, SECOND = "pageviews-20240301-user.bz2", "pageviews-20240302-user.bz2"
DAY = 1_709_251_200  # 2024-03-01 00:00 UTC


def _lines(spark, *rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def _tcp_frame(source: str) -> bytes:
    addresses = b"".join(bytes(int(part) for part in ip.split(".")) for ip in (source, "198.18.0.10"))
    ip = struct.pack(">BBHHHBBH", 0x45, 0, 40, 7, 0, 64, 6, 0) + addresses
    return b"\xaa" * 12 + b"\x08\x00" + ip + struct.pack(">HHIIBBHHH", 40000, 443, 1, 0, 0x50, 2, 0, 0, 0)


def _capture(*times: int, source: str = "10.0.0.1") -> bytes:
    frame = _tcp_frame(source)
    records = b"".join(struct.pack("<IIII", time, 0, len(frame), len(frame)) + frame for time in times)
    return struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1) + records


def _files(spark, **captures: bytes):
    return spark.createDataFrame([(path, bytearray(content)) for path, content in captures.items()], "path string, content binary")


def test_capture_loaded_again_loses_packets_of_other_dates(spark, tmp_path):
    packets, status = f"{tmp_path}/packets", f"{tmp_path}/status"
    capture_jobs.load_packets(_files(spark, a=_capture(DAY, DAY + 86_400), b=_capture(DAY)), packets, status)
    capture_jobs.load_packets(_files(spark, a=_capture(DAY)[:-1] + b"x" + b"cut"), packets, status)
    totals = capture_jobs.stored_packet_totals(spark, packets).collect()
    assert {(str(r.capture_date), r.capture, r.packets) for r in totals} == {("2024-03-01", "a", 1), ("2024-03-01", "b", 1)}
    statuses = capture_jobs.stored_capture_status(spark, status).collect()
    assert {(r.capture, r.status, r.packet_count) for r in statuses} == {("a", "truncated", 1), ("b", "ok", 1)}


def test_address_export_replaces_its_output(spark, tmp_path):
    output, status = f"{tmp_path}/ips", f"{tmp_path}/status"
    files = _files(spark, a=_capture(DAY), b=_capture(DAY, source="10.0.0.2")[:-1])
    for _ in range(2):
        written = capture_jobs.run_endpoint_export(files, output, status, "skip")
        assert {r.ip for r in written.collect()} == {"10.0.0.1", "198.18.0.10"}
        assert {(r.capture, r.status) for r in spark.read.parquet(status).collect()} == {("a", "ok"), ("b", "truncated")}
    with pytest.raises(Exception, match="capture 'b' is truncated"):
        capture_jobs.run_endpoint_export(files, output, status)


def test_sessions_end_after_more_than_a_minute_of_silence(spark):
    times = [DAY + 59, DAY, DAY + 119, DAY + 180, DAY + 181, DAY + 240]
    sessions = pkt.tcp_flow_sessions(pcap.read_packets(_files(spark, a=_capture(*times)))).collect()
    found = sorted((int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.packets, r.syn_packets) for r in sessions)
    start = found[0][0]
    assert [(a - start, b - start, n, syn) for a, b, n, syn in found] == [(0, 119, 3, 3), (180, 240, 3, 3)]


def test_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        packets = pcap.read_packets(_files(spark, a=_capture(DAY + 86_399)))
        assert str(pkt.capture_date_totals(packets).first().capture_date) == "2024-03-01"
        hour = pkt.hourly_protocol_packets(packets).select(F.unix_seconds("hour").alias("hour")).first().hour
        assert hour == DAY + 23 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_redelivered_dates_compare_only_their_own_lines(spark):
    lines = _lines(spark, (FIRST, "x"), (FIRST, "x"), (FIRST, "y"), (f"{FIRST}.1", "x"), (SECOND, "x"))
    (row,) = ops.redelivered_dates(lines).collect()
    assert (str(row.view_date), row.files, row.line_count, row.shared_lines) == ("2024-03-01", [FIRST, f"{FIRST}.1"], 4, 1)
