"""Streams over capture files landing in a folder, with a restart between arrivals."""

from __future__ import annotations

from trafficlens.streaming import jobs

from test_pcap import ipv4_frame, pcap_file


def _burst(first_host: int, count: int) -> bytes:
    # A made-up SYN burst from one source, one packet per host, all in one minute.
    frames = [ipv4_frame("198.19.7.66", "10.0.%d.%d" % divmod(first_host + i, 250), 6, 0x02) for i in range(count)]
    return pcap_file(frames, start=1709251200)


def _run(spark, landing, work):
    files = jobs.capture_file_stream(spark, f"{landing}/*.pcap", files_per_batch=1)
    jobs.start_syn_alert_stream(files, work, min_syn=100, once=True).awaitTermination()
    files = jobs.capture_file_stream(spark, f"{landing}/*.pcap", files_per_batch=1)
    jobs.start_hourly_protocol_stream(files, f"{work}_hourly", once=True).awaitTermination()


def test_syn_alert_spans_files_and_restarts(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    (landing / "a.pcap").write_bytes(_burst(0, 60))
    _run(spark, landing, work)
    assert jobs.read_syn_alerts(spark, work).count() == 0
    (landing / "b.pcap").write_bytes(_burst(60, 60))
    _run(spark, landing, work)
    _run(spark, landing, work)
    rows = [tuple(r) for r in jobs.read_syn_alerts(spark, work).select("src_ip", "syn_only", "acked").collect()]
    assert rows == [("198.19.7.66", 120, 0)]
    hourly = jobs.read_hourly_protocol(spark, f"{work}_hourly").collect()
    assert [(r["ip_proto"], r["packets"], r["captures"]) for r in hourly] == [(6, 120, 2)]
