"""Capture decoding and packet analytics on small capture files built here.

All addresses and packets are made up for the tests.
"""

from __future__ import annotations

import datetime
import struct
from collections import Counter

from trafficlens.operators import packets as pkt
from trafficlens.sources import pcap


def _ip(text: str) -> bytes:
    return bytes(int(p) for p in text.split("."))


def ipv4_frame(src: str, dst: str, proto: int, flags: int = 0, vlan: bool = False, payload: int = 8) -> bytes:
    if proto in (6, 17):
        l4 = struct.pack(">HH", 40000, 443) + (struct.pack(">IIBB", 1, 0, 0x50, flags) + b"\0" * 6 if proto == 6 else b"\0" * 4)
    else:
        l4 = b"\0" * 8
    body = l4 + b"\0" * payload
    header = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(body), 7, 0, 64, proto, 0, _ip(src), _ip(dst))
    tag = struct.pack(">HH", 0x8100, 5) if vlan else b""
    return b"\xaa" * 6 + b"\xbb" * 6 + tag + b"\x08\x00" + header + body


def arp_frame(op: int, sender_ip: str, target_ip: str) -> bytes:
    body = struct.pack(">HHBBH", 1, 0x0800, 6, 4, op) + b"\x02\x00\x00\x00\x00\x01" + _ip(sender_ip) + b"\0" * 6 + _ip(target_ip)
    return b"\xff" * 6 + b"\x02\x00\x00\x00\x00\x01" + b"\x08\x06" + body


def ipv6_frame(src_last: int, proto: int = 17) -> bytes:
    src = b"\x20\x01\x0d\xb8" + b"\0" * 11 + bytes([src_last])
    dst = b"\xfe\x80" + b"\0" * 13 + b"\x01"
    header = struct.pack(">IHBB", 0x60000000, 8, proto, 64) + src + dst
    return b"\xaa" * 6 + b"\xbb" * 6 + b"\x86\xdd" + header + struct.pack(">HHHH", 53, 53, 8, 0)


def pcap_file(frames, endian: str = "<", nano: bool = False, snaplen: int = 65535, link: int = 1, start: int = 1709251200) -> bytes:
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    out = [struct.pack(endian + "IHHiIII", magic, 2, 4, 0, 0, snaplen, link)]
    for i, frame in enumerate(frames):
        kept = frame[:snaplen]
        fraction = i * (1000 if nano else 1)
        out.append(struct.pack(endian + "IIII", start + i, fraction, len(kept), len(frame)) + kept)
    return b"".join(out)


def _files(spark, named):
    stamp = datetime.datetime(2024, 3, 2, tzinfo=datetime.timezone.utc)
    rows = [(path, stamp, len(content), bytearray(content)) for path, content in named.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


TRAFFIC = [
    ("10.0.0.1", "198.18.0.10", 6, 0x02),
    ("10.0.0.1", "198.18.0.10", 6, 0x10),
    ("198.18.0.10", "10.0.0.1", 6, 0x12),
    ("10.0.0.2", "10.255.0.53", 17, 0),
    ("10.255.0.53", "10.0.0.2", 17, 0),
    ("10.0.0.3", "198.18.0.10", 1, 0),
    ("10.0.0.3", "10.0.0.3", 47, 0),
]


def _capture_set():
    frames = [ipv4_frame(s, d, p, f) for s, d, p, f in TRAFFIC]
    return {
        "/caps/a.pcap": pcap_file(frames[:4] + [arp_frame(1, "10.0.0.1", "10.0.0.9"), arp_frame(2, "10.0.0.9", "10.0.0.1")]),
        "/caps/b big.pcap": pcap_file([ipv4_frame(s, d, p, f, vlan=True) for s, d, p, f in TRAFFIC[4:]], endian=">", nano=True),
        "/caps/c.pcap": pcap_file([ipv6_frame(7), ipv4_frame("100.64.0.1", "10.0.0.1", 6, 0x02)], snaplen=54),
        "/caps/cut.pcap": pcap_file(frames[:2])[:-5],
        "/caps/empty.pcap": b"",
        "/caps/header.pcap": pcap_file([]),
        "/caps/bad.pcap": b"\x00\x01\x02\x03" + b"\0" * 40,
        "/caps/ng.pcapng": struct.pack("<I", 0x0A0D0D0A) + b"\0" * 40,
    }


def test_file_statuses(spark):
    status = {r["capture"]: (r["status"], r["packet_count"]) for r in pcap.capture_status(_files(spark, _capture_set())).collect()}
    assert status["/caps/a.pcap"] == ("ok", 6)
    assert status["/caps/b big.pcap"] == ("ok", 3)
    assert status["/caps/cut.pcap"] == ("truncated", 1)
    assert status["/caps/empty.pcap"][0] == "empty"
    assert status["/caps/header.pcap"] == ("ok", 0)
    assert status["/caps/bad.pcap"][0] == "invalid"
    assert status["/caps/ng.pcapng"][0] == "unsupported"


def test_decoded_header_fields(spark):
    packets = pcap.read_packets(_files(spark, _capture_set()), mode="permissive")
    rows = packets.where("ether_type = 2048").select("capture", "src_ip", "dst_ip", "ip_proto", "tcp_flags").collect()
    got = Counter((r["src_ip"], r["dst_ip"], r["ip_proto"]) for r in rows)
    want = Counter((s, d, p) for s, d, p, _ in TRAFFIC[:4] + TRAFFIC[4:] + TRAFFIC[:1])
    want[("100.64.0.1", "10.0.0.1", 6)] += 1
    assert got == +want
    v6 = packets.where("ether_type = 34525").select("src_ip6", "dst_ip6", "ip_proto").collect()
    assert [(r["src_ip6"], r["dst_ip6"], r["ip_proto"]) for r in v6] == [("2001:db8::7", "fe80::1", 17)]
    arp = pkt.arp_address_pairs(packets).collect()
    assert sorted((r["sender_ip"], r["requests"], r["replies"]) for r in arp) == [("10.0.0.1", 1, 0), ("10.0.0.9", 0, 1)]


def test_snapshot_length_cuts_frames(spark):
    packets = pcap.read_packets(_files(spark, {"/caps/c.pcap": _capture_set()["/caps/c.pcap"]}))
    rows = packets.select("captured_len", "original_len", "tcp_flags").collect()
    assert all(r["captured_len"] <= 54 for r in rows)
    assert any(r["captured_len"] < r["original_len"] for r in rows)
    # The TCP flags byte lies beyond 54 captured bytes only for IPv6 and
    # within them for IPv4 (14 + 20 + 13).
    assert sorted(r["tcp_flags"] is not None for r in rows) == [False, True]


def test_packet_aggregates_match_plain_python(spark):
    named = {k: v for k, v in _capture_set().items() if k in ("/caps/a.pcap", "/caps/b big.pcap")}
    packets = pcap.read_packets(_files(spark, named))
    traffic = TRAFFIC[:4] + TRAFFIC[4:]
    endpoints = {r["ip"] for r in pkt.endpoint_ips(pkt.ipv4_packets(packets)).collect()}
    assert endpoints == {a for s, d, _, _ in traffic for a in (s, d)}
    protocols = {r["ip_proto"]: r["packets"] for r in pkt.protocol_packet_counts(packets).where("ip_proto IS NOT NULL").collect()}
    assert protocols == dict(Counter(p for _, _, p, _ in traffic))
    involved = Counter(a for s, d, _, _ in traffic for a in {s, d})
    top = pkt.top_talkers(packets, k=3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert [r["packets"] for r in top] == sorted(involved.values(), reverse=True)[:3]
    convs = {(r["ip_a"], r["ip_b"], r["ip_proto"]): r["packets"] for r in pkt.host_conversations(packets).collect()}
    assert convs[("10.0.0.1", "198.18.0.10", 6)] == 3


def test_syn_report_counts_syn_without_ack(spark):
    frames = [ipv4_frame("198.19.7.66", "10.0.0.%d" % (i % 200 + 1), 6, 0x02) for i in range(120)]
    frames += [ipv4_frame("10.0.0.1", "198.18.0.10", 6, 0x02), ipv4_frame("10.0.0.1", "198.18.0.10", 6, 0x10)]
    frames += [ipv6_frame(9, proto=6)]
    packets = pcap.read_packets(_files(spark, {"/caps/syn.pcap": pcap_file(frames)}))
    rows = pkt.syn_scan_report(packets, 100).collect()
    assert [(r["src_ip"], r["syn_only"], r["acked"], r["ratio"]) for r in rows] == [("198.19.7.66", 120, 0, 120.0)]
