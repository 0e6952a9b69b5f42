"""Captures of both formats, of any size, and the names and connections found in them.

All addresses, names and packets are made up for the tests.
"""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from test_pcap import arp_frame, ipv4_frame, pcap_file
from trafficlens.operators import connections as cn
from trafficlens.plans import capture_jobs
from trafficlens.sources import files, pcap

CLIENT, OTHER, RESOLVER, SERVER = "10.0.0.1", "10.0.0.2", "10.255.0.53", "100.64.0.9"


def block(order: str, kind: int, body: bytes) -> bytes:
    body += b"\0" * (-len(body) % 4)
    size = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", kind) + size + body + size


def section(order: str) -> bytes:
    return block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))


def interface(order: str, link: int = 1, snaplen: int = 0, options: bytes = b"") -> bytes:
    return block(order, 1, struct.pack(order + "HHI", link, 0, snaplen) + options)


def enhanced(order: str, number: int, units: int, frame: bytes, original: int | None = None) -> bytes:
    head = struct.pack(order + "5I", number, units >> 32, units & 0xFFFFFFFF, len(frame), original or len(frame))
    return block(order, 6, head + frame)


def captures(spark, **contents: bytes):
    return spark.createDataFrame([(name, bytearray(content)) for name, content in contents.items()], "path string, content binary")


def test_pcapng_sections_clocks_and_simple_packets(spark):
    frame = ipv4_frame(CLIENT, SERVER, 6, 2)
    nanoseconds = struct.pack("<HHB3x", 9, 1, 9) + struct.pack("<HHq", 14, 8, 100) + struct.pack("<HH", 0, 0)
    binary = struct.pack(">HHB3x", 9, 1, 0x80 | 10)
    first = section("<") + interface("<", snaplen=40) + interface("<", options=nanoseconds) + enhanced("<", 0, 5_000_001, frame)
    first += block("<", 99, b"unknown") + enhanced("<", 1, 2_000_000_999, frame, 900) + block("<", 3, struct.pack("<I", len(frame)) + frame[:40])
    second = section(">") + interface(">", link=147, options=binary) + enhanced(">", 0, 3 * 1024 + 512, frame)
    whole = first + second + interface(">", link=101) + enhanced(">", 1, 1024, frame[14:])
    tables = captures(spark, ng=whole, cut=(first + second)[:-5], classic=pcap_file([frame]), bad=section("<") + enhanced("<", 0, 1, frame))
    rows = pcap.read_packets(tables, "permissive", (pcap.PCAPNG,)).orderBy("capture", "packet_no").collect()
    found = [(r.packet_no, r.interface_id, r.ts_us, r.captured_len, r.original_len, r.src_ip) for r in rows if r.capture == "ng"]
    size = len(frame)
    assert found == [
        (1, 0, 5_000_001, size, size, CLIENT),
        (2, 1, 102_000_000, size, 900, CLIENT),
        (3, 0, None, 40, size, CLIENT),
        (4, 0, 3_500_000, size, size, None),
        (5, 1, 1024, size - 14, size - 14, CLIENT),
    ]
    assert [r.packet_no for r in rows if r.capture == "cut"] == [1, 2, 3]
    assert {r.capture for r in rows} == {"ng", "cut"}
    status = {r.capture: r.status for r in pcap.file_headers(tables, pcap.ALL_FORMATS).collect()}
    assert status == {"ng": "ok", "cut": "truncated", "classic": "ok", "bad": "truncated"}


def test_stored_file_beyond_two_gibibytes(spark, tmp_path):
    """A sparse file: four records of 700 MB each, of which only the headers are on the disk."""
    body, frame = 700 << 20, ipv4_frame(CLIENT, SERVER, 6, 2)
    folder = tmp_path / "big captures"
    folder.mkdir()
    with open(folder / "a b.pcap", "wb") as file:
        file.write(pcap_file([]))
        for second in range(4):
            file.write(struct.pack("<IIII", second, 0, body, body) + frame)
            file.seek(body - len(frame), 1)
        file.truncate()
    (folder / "none.pcap").write_bytes(b"")
    listing = pcap.list_capture_files(spark, f"{folder}/*.pcap")
    rows = {r.capture.rpartition("/")[2]: tuple(r)[1:] for r in pcap.capture_extents(listing).collect()}
    assert rows == {"a b.pcap": ("ok", 4, 4 * body, 24 + 4 * (16 + body)), "none.pcap": ("empty", 0, 0, 0)}
    packets = pcap.read_packets(listing, "permissive").select("ts_us", "src_ip", "captured_len").collect()
    assert sorted(map(tuple, packets)) == [(second * 1_000_000, CLIENT, body) for second in range(4)]


def test_storages_are_named_as_hadoop_does(monkeypatch):
    monkeypatch.setattr(files.fs, "FileSystem", type("Stores", (), {"from_uri": staticmethod(lambda uri: (uri, uri.split("://")[1]))}))
    assert files.locate("s3a://bucket/a b/c.pcap") == ("s3://bucket/", "bucket/a b/c.pcap")
    assert files.locate("file:/tmp/x y")[1] == files.locate("/tmp/x y")[1] == files.locate("file:///tmp/x y")[1] == "/tmp/x y"


# DNS.


def name(text: str) -> bytes:
    return b"".join(bytes([len(label)]) + label.encode() for label in text.split(".")) + b"\0"


def record(owner: bytes, kind: int, data: bytes, group: int = 1, ttl: int = 60) -> bytes:
    return owner + struct.pack(">HHIH", kind, group, ttl, len(data)) + data


def dns(question: str, *answers: bytes, response: bool = True, code: int = 0, number: int = 7) -> bytes:
    return struct.pack(">6H", number, response << 15 | code, 1, len(answers), 0, 0) + name(question) + struct.pack(">HH", 1, 1) + b"".join(answers)


def udp_frame(source: str, target: str, source_port: int, target_port: int, payload: bytes) -> bytes:
    frame = bytearray(ipv4_frame(source, target, 17, payload=len(payload) - 0))
    frame[34:42] = struct.pack(">HHHH", source_port, target_port, 8 + len(payload), 0)
    return bytes(frame[:42]) + payload


def quad(ip: str) -> bytes:
    return bytes(map(int, ip.split(".")))


TO_QUESTION = b"\xc0\x0c"


def test_dns_answers_with_compressed_names(spark):
    alias = record(TO_QUESTION, 5, b"\x04edge\xc0\x10")
    # The alias' data begin after the question (12 + 17 + 4 bytes) and the record's 12 bytes of head.
    message = dns("WWW.shop.example", alias, record(b"\xc0\x2e", 1, quad(SERVER)), record(TO_QUESTION, 1, b"\0" * 16), record(TO_QUESTION, 1, quad(OTHER), group=3))
    frames = [udp_frame(RESOLVER, CLIENT, 53, 999, message), udp_frame(CLIENT, RESOLVER, 999, 53, message)]
    frames += [udp_frame(RESOLVER, CLIENT, 53, 999, message[:-30]), udp_frame(RESOLVER, CLIENT, 53, 999, b"short")]
    packets = pcap.read_packets(captures(spark, a=pcap_file(frames)), payload_ports=(53,))
    rows = [tuple(r) for r in cn.dns_answers(packets).select("packet_no", "answer_no", "query_name", "record_name", "ip", "ttl").collect()]
    assert rows[0] == (1, 2, "www.shop.example", "edge.shop.example", SERVER, 60)
    assert {row[0] for row in rows} <= {1, 3}


def test_messages_are_read_where_captures_are_decoded(spark):
    """The messages are made up for the test."""
    get = bytes.fromhex("302602010004067075626c6963a019020101020100020100300e300c06082b060102010105000500")
    pointer = dns("4.3.2.1.in-addr.arpa", record(TO_QUESTION, 12, name("a.example")), record(TO_QUESTION, 1, quad(OTHER)))
    frames = [udp_frame(CLIENT, SERVER, 999, 161, get), udp_frame(RESOLVER, CLIENT, 53, 999, pointer), udp_frame(CLIENT, SERVER, 999, 80, pointer)]
    values = capture_jobs.packet_values(captures(spark, a=pcap_file([*frames, ipv4_frame(CLIENT, SERVER, 6)])), with_payloads=True)
    ips = {r.value for r in values.where("kind = 'ip'").collect()}
    assert ips >= {CLIENT, SERVER, RESOLVER, OTHER, "4.3.2.1", "1.3.6.1"}
    # A second Python step would double the workers that an executor holds.
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_lookups(spark):
    def sent(query: str, response: bool, number: int, code: int = 0) -> bytes:
        ends = (RESOLVER, CLIENT, 53, 999) if response else (CLIENT, RESOLVER, 999, 53)
        return udp_frame(*ends, dns(query, response=response, code=code, number=number))

    # A second lies between packets. The first question is sent twice.
    frames = [sent("a.example", False, 1), sent("A.example", False, 1), sent("a.example", True, 1, 2), sent("a.example", True, 1)]
    frames += [sent("a.example", False, 2), sent("a.example", True, 2, 3), sent("b.example", False, 3), sent("b.example", True, 4), sent("b.example", False, 5), sent("b.example", True, 5, 2)]
    packets = pcap.read_packets(captures(spark, a=pcap_file(frames)), payload_ports=(53,))
    rows = sorted(map(tuple, cn.dns_lookups(packets).collect()))
    assert [row[:-1] for row in rows] == [("a.example", 2, 1, 1, 0, 0), ("b.example", 2, 0, 0, 1, 1)]
    assert [row[-1] for row in rows] == pytest.approx([1500.0015, 1000.001], abs=1e-6)


@pytest.mark.parametrize("slot_seconds", [2, 1000])
def test_traffic_belongs_to_the_latest_answer(spark, slot_seconds):
    def answer(query: str, client: str) -> bytes:
        return udp_frame(RESOLVER, client, 53, 999, dns(query, record(TO_QUESTION, 1, quad(SERVER))))

    out, back = ipv4_frame(CLIENT, SERVER, 6), ipv4_frame(SERVER, CLIENT, 6)
    frames = [out, answer("a.example", CLIENT), out, back, answer("a.example", OTHER), out, out, answer("b.example", CLIENT), back, ipv4_frame(OTHER, SERVER, 1), ipv4_frame(OTHER, CLIENT, 1), arp_frame(1, CLIENT, OTHER)]
    packets = pcap.read_packets(captures(spark, a=pcap_file(frames), b=pcap_file([out])), payload_ports=(53,))
    rows = {r.domain: tuple(r)[1:] for r in cn.domain_traffic(packets, cn.dns_answers(packets), slot_seconds * 1_000_000).collect()}
    tcp, icmp = len(out), len(ipv4_frame(OTHER, SERVER, 1))
    assert rows == {"a.example": (5, 4 * tcp + icmp, 2, 1), "b.example": (1, tcp, 1, 1), None: (3, 2 * tcp + icmp, None, None)}


def tcp_frame(source: str, target: str, ports: tuple[int, int], seq: int, ack: int, flags: int) -> bytes:
    frame = bytearray(ipv4_frame(source, target, 6, flags))
    frame[34:46] = struct.pack(">HHII", *ports, seq, ack)
    return bytes(frame)


def test_handshakes_with_wrapped_numbers(spark):
    top = 2**32 - 1

    def ask(port: int, seq: int, client: str = CLIENT) -> bytes:
        return tcp_frame(client, SERVER, (port, 443), seq, 0, 0x02)

    def reply(port: int, seq: int, ack: int) -> bytes:
        return tcp_frame(SERVER, CLIENT, (443, port), seq, ack, 0x12)

    def confirm(port: int, seq: int, ack: int, flags: int = 0x10) -> bytes:
        return tcp_frame(CLIENT, SERVER, (port, 443), seq, ack, flags)

    frames = [confirm(1, 0, 0), ask(1, top), ask(1, top), reply(1, top, 0)]  # completed before it was asked, and sent again
    frames += [ask(2, 5), reply(2, 8, 6), confirm(2, 6, 10)]  # confirms another number
    frames += [ask(3, 5), reply(3, 8, 6), confirm(3, 6, 9, 0x14)]  # reset
    frames += [ask(4, 5), reply(4, 8, 7), ask(4, 5, OTHER)]  # two clients without an answer
    found = cn.tcp_handshakes(pcap.read_packets(captures(spark, a=pcap_file(frames), b=pcap_file([confirm(2, 6, 9)])))).collect()
    assert [tuple(r) for r in found] == [(SERVER, 443, 5, 3, 1, 2)]


def test_packets_of_unanswered_clients_are_saved(spark, tmp_path):
    alike = "11.0.0.1"  # shares the last three bytes with the suspect

    def ask(client: str, port: int) -> bytes:
        return tcp_frame(client, SERVER, (port, 443), 5, 0, 0x02)

    answer = tcp_frame(SERVER, CLIENT, (443, 1), 8, 6, 0x12)
    scan = [ask(CLIENT, 1), answer, ask(CLIENT, 2), ask(CLIENT, 3), ask(alike, 1), arp_frame(1, CLIENT, OTHER)]
    half = [frame for port in range(4) for frame in (ask(OTHER, port), tcp_frame(SERVER, OTHER, (443, port), 8, 6, 0x12))][:4] + [ask(OTHER, 8), ask(OTHER, 9)]
    icmp = ipv4_frame(OTHER, CLIENT, 1, payload=50)
    ng = section("<") + interface("<", link=101) + enhanced("<", 0, 7, icmp[14:], 999) + enhanced("<", 0, 3, ipv4_frame(CLIENT, CLIENT, 17)[14:])
    files_ = captures(spark, a=pcap_file(scan), b=pcap_file([*half, answer])[:-3], ng=ng)
    (row,) = capture_jobs.export_suspect_packets(files_, str(tmp_path), min_attempts=3).collect()
    originals = pcap.read_packets(files_, "permissive", pcap.ALL_FORMATS).where((F.col("src_ip") == CLIENT) | (F.col("dst_ip") == CLIENT))
    expected = [tuple(r) for r in originals.orderBy("ts_us", "capture", "packet_no").select("ts_us", "src_ip", "dst_ip", "ip_proto").collect()]
    size = 4 * (len(answer) - 14) + len(icmp) - 14 + len(ipv4_frame(CLIENT, CLIENT, 17)) - 14
    assert (row.suspect_ip, row.captures, row.packets, row.bytes) == (CLIENT, 2, 6, size)

    assert [path.name for path in (tmp_path / "captures").iterdir()] == [f"{CLIENT}.pcap"]
    content = (tmp_path / "captures" / f"{CLIENT}.pcap").read_bytes()
    assert len(content) == 24 + 16 * row.packets + row.bytes
    written = pcap.read_packets(captures(spark, saved=content), "strict").orderBy("packet_no").collect()
    assert [(r.ts_us, r.src_ip, r.dst_ip, r.ip_proto) for r in written] == expected
    assert written[1].original_len == 999 and written[1].ts == row.first_ts + (written[1].ts - written[0].ts)

    nobody = capture_jobs.export_suspect_packets(files_, str(tmp_path / "none"), min_attempts=4)
    assert nobody.count() == 0


def test_audit_of_decoded_text(spark, tmp_path):
    answer = udp_frame(RESOLVER, CLIENT, 53, 999, dns("a.example", record(TO_QUESTION, 1, quad(SERVER))))
    contents = {name: pcap_file([answer]) for name in ("same", "differs", "alone")} | {"unreadable": b"?" * 30}
    lines = [("same", 1, f"{RESOLVER}.53 > {CLIENT}.999: 7 1/0/0 a.example. A {SERVER}")] * 2
    lines += [("differs", 1, f"{RESOLVER}.53 > {CLIENT}.999"), ("differs", 4, OTHER), ("text", 2, OTHER), ("unreadable", 1, "nothing")]
    dumps = spark.createDataFrame(lines, "capture string, line_no bigint, text string")
    rows = {r.capture: tuple(r)[1:] for r in capture_jobs.audit_capture_text(captures(spark, **contents), dumps, str(tmp_path)).collect()}
    assert rows == {
        "same": ("same", 3, 3, 0, 0, 0),
        "differs": ("differs", 3, 3, 1, 1, 2),
        "alone": ("no_text", 3, None, None, None, None),
        "text": ("no_binary", None, 1, None, None, 1),
        "unreadable": ("same", 0, 0, 0, 0, 0),
    }
    one_sided = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/one_sided").collect()}
    assert one_sided == {("differs", SERVER, "binary"), ("differs", OTHER, "text")}


def test_ipv6_text(spark):
    from ipaddress import ip_address

    from trafficlens.functions.packet import ipv6_text

    texts = ["::", "::1", "1::", "fe80::1", "2001:db8::1:0:0:1", "1:0:0:2::3", "1:2:3:4:5:6:7:8", "0:1::", "1:0:2:3:4:5:6:7"]
    rows = spark.createDataFrame([(text, bytearray(ip_address(text).packed)) for text in texts] + [(None, None)], "text string, raw binary")
    assert all(r.text == r.found for r in rows.select("text", ipv6_text(F.col("raw")).alias("found")).collect())
