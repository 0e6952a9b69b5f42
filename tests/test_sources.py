"""Reading dump files and capture files straight from storage."""

from __future__ import annotations

import bz2
import gzip

from trafficlens import cli
from trafficlens.sources import dump_files, pcap
from trafficlens.sources import text_sinks

from test_pcap import TRAFFIC, ipv4_frame, pcap_file


def test_dump_lines_from_compressed_files(spark, tmp_path):
    # Made-up dump lines; one ends in a carriage return.
    (tmp_path / "pageviews-20240301-user.bz2").write_bytes(bz2.compress(b"en.pedia A 1 desktop 3 A3\r\nfr.pedia B 2 desktop 4 B4\n"))
    (tmp_path / "pageviews 20240302+x.gz").write_bytes(gzip.compress(b"de.pedia C 3 desktop 5 C5\n"))
    rows = sorted(tuple(r) for r in dump_files.read_dump_lines(spark, str(tmp_path)).collect())
    assert rows == [
        ("pageviews 20240302+x.gz", "de.pedia C 3 desktop 5 C5"),
        ("pageviews-20240301-user.bz2", "en.pedia A 1 desktop 3 A3\r"),
        ("pageviews-20240301-user.bz2", "fr.pedia B 2 desktop 4 B4"),
    ]


def test_command_line_programs(spark, tmp_path):
    dumps = tmp_path / "dumps"
    dumps.mkdir()
    (dumps / "pageviews-20240301-user.bz2").write_bytes(bz2.compress(b"en.pedia A 1 desktop 3 A3\nen.pedia B 2 desktop 4 B4\nbad\n"))
    cli.main(["pageview-totals", str(dumps), str(tmp_path / "totals")])
    assert [tuple(r)[1:] for r in text_sinks.read_totals(spark, str(tmp_path / "totals")).collect()] == [("en.pedia", 7)]
    caps = tmp_path / "caps"
    caps.mkdir()
    (caps / "a.pcap").write_bytes(pcap_file([ipv4_frame(s, d, p, f) for s, d, p, f in TRAFFIC]))
    cli.main(["endpoint-export", str(caps / "*.pcap"), str(tmp_path / "ips"), str(tmp_path / "status")])
    got = {r["ip"] for r in text_sinks.read_ip_list(spark, str(tmp_path / "ips")).collect()}
    assert got == {a for s, d, _, _ in TRAFFIC for a in (s, d)}
    assert pcap.list_capture_files(spark, str(caps / "*.pcap")).count() == 1
