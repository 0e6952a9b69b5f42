"""Network header fields of many frames at once.

The frames lie in one buffer. Every field is read for all of them with one
numpy operation a byte, so a capture is decoded where it is read and only
numbers leave the task. A field is null where its bytes were not captured.

Link layers: Ethernet (1) with up to three 802.1Q/802.1ad tags, raw IP (101,
the version picks IPv4 or IPv6) and Linux cooked capture (113, a 16-byte
header). Network layers: IPv4, IPv6 (fixed header only) and ARP.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LINK_ETHERNET, LINK_RAW, LINK_COOKED = 1, 101, 113
IPV4, ARP, IPV6 = 0x0800, 0x0806, 0x86DD
VLAN_TYPES = (0x8100, 0x88A8, 0x9100)
TCP, UDP = 6, 17

# Columns of numbers in the order they are returned, with their Arrow types.
NUMBER_FIELDS = {
    "ether_type": pa.int32(),
    "src_ip_value": pa.int64(),
    "dst_ip_value": pa.int64(),
    "ip_proto": pa.int32(),
    "ip_header_len": pa.int32(),
    "ip_total_len": pa.int32(),
    "ip_id": pa.int32(),
    "more_fragments": pa.bool_(),
    "fragment_offset": pa.int32(),
    "src_port": pa.int32(),
    "dst_port": pa.int32(),
    "tcp_flags": pa.int32(),
    "tcp_seq": pa.int64(),
    "tcp_ack": pa.int64(),
    "arp_op": pa.int32(),
    "arp_sender_mac_value": pa.int64(),
    "arp_sender_ip_value": pa.int64(),
    "arp_target_ip_value": pa.int64(),
}
BINARY_FIELDS = ("src_ip6_bytes", "dst_ip6_bytes", "payload")


def cut(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """A binary column of the given ranges of ``data``, null where not ``wanted``."""
    sizes = np.where(wanted, sizes, 0)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    buffers = [pa.array(wanted).buffers()[1], pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


class Frames:
    """Frames within ``data``: where each starts and how many of its bytes are there."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, sizes

    def has(self, end: np.ndarray | int) -> np.ndarray:
        return self.sizes >= end

    def number(self, at: np.ndarray | int, size: int, where: np.ndarray) -> np.ndarray:
        """Big-endian unsigned numbers at an offset in each frame; 0 where the field isn't there."""
        there = where & self.has(at + size)
        first = np.where(there, self.starts + at, 0)
        result = np.zeros(len(first), np.int64)
        for byte in range(size):
            result = result << 8 | self.data[first + byte]
        return np.where(there, result, 0)


def network_layer(frames: Frames, link: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each frame's EtherType, whether it has one, and where its network header starts within it."""
    ethernet, cooked = link == LINK_ETHERNET, link == LINK_COOKED
    type_at = np.where(cooked, 14, 12)
    for _ in range(3):
        type_at += 4 * (ethernet & np.isin(frames.number(type_at, 2, ethernet), VLAN_TYPES))
    ether = frames.number(type_at, 2, ethernet | cooked)
    version = frames.number(0, 1, link == LINK_RAW) >> 4
    ether = np.where(version == 4, IPV4, np.where(version == 6, IPV6, ether))
    typed = (ethernet | cooked) & frames.has(type_at + 2) | (version == 4) | (version == 6)
    return ether, typed, np.where(link == LINK_RAW, 0, type_at + 2)


def header_columns(frames: Frames, link: np.ndarray, payload_ports: tuple[int, ...] = ()) -> dict[str, pa.Array]:
    """All header fields of the frames as Arrow columns.

    ``link`` holds each frame's link type. ``payload`` is filled for UDP
    packets from or to one of ``payload_ports``, as far as captured.
    """
    ether, typed, l3 = network_layer(frames, link)
    ipv4, ipv6, arp = (typed & (ether == kind) for kind in (IPV4, IPV6, ARP))
    whole_ipv4 = ipv4 & frames.has(l3 + 20)
    number = frames.number
    proto = np.where(ipv4, number(l3 + 9, 1, ipv4), number(l3 + 6, 1, ipv6))
    proto_known = ipv4 & frames.has(l3 + 10) | ipv6 & frames.has(l3 + 7)
    header_size = (number(l3, 1, ipv4) & 15) * 4
    fragment = number(l3 + 6, 2, ipv4)
    arp_body = arp & frames.has(l3 + 28) & (number(l3 + 4, 1, arp) == 6) & (number(l3 + 5, 1, arp) == 4)

    # The transport header follows the options of a first (or only) IPv4
    # fragment, or the fixed IPv6 header.
    l4 = l3 + np.where(ipv6, 40, header_size)
    transport = ipv6 | ipv4 & frames.has(l3 + 8) & (fragment & 0x1FFF == 0) & (header_size >= 20)
    tcp, udp = transport & proto_known & (proto == TCP), transport & proto_known & (proto == UDP)
    ports = (tcp | udp) & frames.has(l4 + 4)
    whole_tcp = tcp & frames.has(l4 + 20)
    src_port, dst_port = number(l4, 2, ports), number(l4 + 2, 2, ports)

    fields = {
        "ether_type": (ether, typed),
        "src_ip_value": (number(l3 + 12, 4, whole_ipv4), whole_ipv4),
        "dst_ip_value": (number(l3 + 16, 4, whole_ipv4), whole_ipv4),
        "ip_proto": (proto, proto_known),
        "ip_header_len": (header_size, ipv4 & frames.has(l3 + 1)),
        "ip_total_len": (number(l3 + 2, 2, ipv4), ipv4 & frames.has(l3 + 4)),
        "ip_id": (number(l3 + 4, 2, ipv4), ipv4 & frames.has(l3 + 6)),
        "more_fragments": (fragment >> 13 & 1, ipv4 & frames.has(l3 + 8)),
        "fragment_offset": (fragment & 0x1FFF, ipv4 & frames.has(l3 + 8)),
        "src_port": (src_port, ports),
        "dst_port": (dst_port, ports),
        "tcp_flags": (number(l4 + 13, 1, tcp), tcp & frames.has(l4 + 14)),
        "tcp_seq": (number(l4 + 4, 4, whole_tcp), whole_tcp),
        "tcp_ack": (number(l4 + 8, 4, whole_tcp), whole_tcp),
        "arp_op": (number(l3 + 6, 2, arp), arp & frames.has(l3 + 8)),
        "arp_sender_mac_value": (number(l3 + 8, 6, arp_body), arp_body),
        "arp_sender_ip_value": (number(l3 + 14, 4, arp_body), arp_body),
        "arp_target_ip_value": (number(l3 + 24, 4, arp_body), arp_body),
    }
    columns = {
        name: pa.array(fields[name][0].astype(kind.to_pandas_dtype()), kind, mask=~fields[name][1])
        for name, kind in NUMBER_FIELDS.items()
    }
    of_ports = np.isin(src_port, payload_ports) | np.isin(dst_port, payload_ports)
    wanted = udp & ports & frames.has(l4 + 8) & of_ports
    # Bytes after the datagram's stated end only fill up the frame.
    stated = number(l4 + 4, 2, wanted) - 8
    payload = np.minimum(frames.sizes - l4 - 8, np.where(stated >= 0, stated, frames.sizes))
    sixteen = np.full(len(link), 16)
    columns["src_ip6_bytes"] = cut(frames.data, frames.starts + l3 + 8, sixteen, ipv6 & frames.has(l3 + 24))
    columns["dst_ip6_bytes"] = cut(frames.data, frames.starts + l3 + 24, sixteen, ipv6 & frames.has(l3 + 40))
    columns["payload"] = cut(frames.data, frames.starts + l4 + 8, payload, wanted)
    return columns
