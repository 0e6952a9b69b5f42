"""Text forms and times of decoded packet fields, as Spark expressions.

The fields themselves are read from the frames where a capture is decoded
(:mod:`trafficlens.functions.headers`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ETHERTYPE_IPV4 = 2048
ETHERTYPE_ARP = 2054
ETHERTYPE_IPV6 = 34525
PROTO_ICMP = 1
PROTO_TCP = 6
PROTO_UDP = 17
PROTO_ICMPV6 = 58

TCP_FIN, TCP_SYN, TCP_RST, TCP_PSH, TCP_ACK = 0x01, 0x02, 0x04, 0x08, 0x10


def dotted_quad(value: Column) -> Column:
    """Dotted-decimal text of a 32-bit address value."""
    return F.concat_ws(
        ".",
        F.shiftright(value, 24).bitwiseAND(255).cast("string"),
        F.shiftright(value, 16).bitwiseAND(255).cast("string"),
        F.shiftright(value, 8).bitwiseAND(255).cast("string"),
        value.bitwiseAND(255).cast("string"),
    )


def ipv4_value(text: Column) -> Column:
    """32-bit value of a dotted-decimal address, for ordering addresses numerically."""
    parts = F.split(text, r"\.")
    return (
        F.shiftleft(F.get(parts, 0).cast("bigint"), 24)
        + F.shiftleft(F.get(parts, 1).cast("bigint"), 16)
        + F.shiftleft(F.get(parts, 2).cast("bigint"), 8)
        + F.get(parts, 3).cast("bigint")
    )


def ipv6_text(address: Column) -> Column:
    """Text form of a 16-byte IPv6 address: lower-case hex groups, longest zero run as ``::``.

    The expression is large, so plans group on the raw bytes and format
    the (far fewer) aggregated rows.
    """
    groups = [F.lower(F.conv(F.hex(F.substring(address, 1 + 2 * i, 2)), 16, 16)) for i in range(8)]
    padded = F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":"))

    def shortened(text: Column, zeros: str) -> Column:
        at = F.instr(text, zeros)
        return F.concat(F.substring(text, F.lit(1), at - 1), F.lit("::"), F.substring(text, at + len(zeros), F.lit(1 << 20)))

    def compress(text: Column) -> Column:
        """The first of the longest runs of zeros replaced, longer ones tried before shorter ones."""
        result = text
        for run in range(2, 9):
            zeros = ":" + ":".join(["0"] * run) + ":"
            result = F.when(F.contains(text, F.lit(zeros)), shortened(text, zeros)).otherwise(result)
        return result

    # As lambdas over arrays of one text, both steps name it without repeating its expression.
    steps = F.transform(F.array(padded), compress)
    trimmed = F.transform(steps, lambda text: F.regexp_replace(text, "^:(?!:)|(?<!:):$", ""))
    return F.when(address.isNotNull(), F.get(trimmed, F.lit(0)))


def mac_text(value: Column) -> Column:
    """A 48-bit hardware address as lower-case two-digit hex joined by ``:``."""
    return F.regexp_replace(F.lpad(F.lower(F.hex(value)), 12, "0"), "(..)(?!$)", "$1:")


def with_text_fields(packets: DataFrame) -> DataFrame:
    """Adds to decoded packets their time, addresses as text, and lengths as ints.

    Only the columns that a query uses are computed.
    """

    def ipv4(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), dotted_quad(F.col(name)))

    def as_int(name: str) -> Column:
        """Lengths are unsigned; those beyond the range of an int become its largest value."""
        return F.least(F.col(name), F.lit(2**31 - 1)).cast("int")

    return packets.select(
        "*",
        F.timestamp_micros("ts_us").alias("ts"),
        as_int("captured_bytes").alias("captured_len"),
        as_int("original_bytes").alias("original_len"),
        ipv4("src_ip_value").alias("src_ip"),
        ipv4("dst_ip_value").alias("dst_ip"),
        ipv6_text(F.col("src_ip6_bytes")).alias("src_ip6"),
        ipv6_text(F.col("dst_ip6_bytes")).alias("dst_ip6"),
        mac_text(F.col("arp_sender_mac_value")).alias("arp_sender_mac"),
        ipv4("arp_sender_ip_value").alias("arp_sender_ip"),
        ipv4("arp_target_ip_value").alias("arp_target_ip"),
    )


def utc_floor(ts: Column, seconds: int) -> Column:
    """The start of the UTC interval of ``seconds`` that holds ``ts``, whatever the session's time zone."""
    since_epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(since_epoch - F.pmod(since_epoch, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


PACKET_COLUMNS = (
    "capture",
    "packet_no",
    "ts",
    "ether_type",
    "src_ip",
    "dst_ip",
    "ip_proto",
    "captured_len",
    "original_len",
)


def protocol_name(ip_proto: Column) -> Column:
    """``TCP``, ``UDP`` or ``ICMP`` (IPv4 ICMP and ICMPv6) for a protocol number, else null."""
    return (
        F.when(ip_proto == PROTO_TCP, F.lit("TCP"))
        .when(ip_proto == PROTO_UDP, F.lit("UDP"))
        .when(ip_proto.isin(PROTO_ICMP, PROTO_ICMPV6), F.lit("ICMP"))
    )
