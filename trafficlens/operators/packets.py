"""Packet-table analytics: endpoints, talkers, conversations, flows and scans.

Input is the packet table of :mod:`trafficlens.sources.pcap` (one row per
record with decoded header fields). Every operator is a projection and one
or two hash aggregations with map-side partial aggregation, so a hot
address (a busy server holding a large share of packets) is reduced inside
each task before anything is shuffled. Global top-k results are planned as
``TakeOrderedAndProject`` (a bounded heap per task), never a full sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import packet as pk

SESSION_GAP_SECONDS = 60

def ipv4_packets(packets: DataFrame) -> DataFrame:
    """``(capture, packet_no, src_ip, dst_ip)`` of packets whose network layer is IPv4."""
    return packets.where(
        (F.col("ether_type") == pk.ETHERTYPE_IPV4) & F.col("src_ip").isNotNull()
    ).select("capture", "packet_no", "src_ip", "dst_ip")


def endpoint_ips(ipv4: DataFrame) -> DataFrame:
    """``(ip)``: the distinct union of source and destination addresses, in one scan."""
    return ipv4.select(F.explode(F.array("src_ip", "dst_ip")).alias("ip")).distinct()


def protocol_packet_counts(packets: DataFrame) -> DataFrame:
    """``(ip_proto, protocol, packets, bytes)`` per transport protocol number, null for non-IP."""
    return (
        packets.groupBy("ip_proto")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum(F.col("original_len").cast("bigint")).alias("bytes"))
        .select("ip_proto", pk.protocol_name(F.col("ip_proto")).alias("protocol"), "packets", "bytes")
    )


def _address_roles(packets: DataFrame) -> DataFrame:
    """One row per (IPv4 packet, distinct address in it) with its sent/received roles.

    Addresses are carried as 32-bit values, a smaller shuffle key than
    their text; callers format the aggregated rows.
    """
    ipv4 = packets.where((F.col("ether_type") == pk.ETHERTYPE_IPV4) & F.col("src_ip_value").isNotNull())
    return ipv4.select(
        F.explode(F.array_distinct(F.array("src_ip_value", "dst_ip_value"))).alias("ip_value"),
        "src_ip_value",
        "dst_ip_value",
        "original_len",
    ).select(
        "ip_value",
        (F.col("ip_value") == F.col("src_ip_value")).alias("is_src"),
        (F.col("ip_value") == F.col("dst_ip_value")).alias("is_dst"),
        F.col("original_len").cast("bigint").alias("original_len"),
    )


def _address_counts(packets: DataFrame) -> DataFrame:
    """``(ip_value, packets, sent, received, bytes_sent)`` per IPv4 address value."""
    return _address_roles(packets).groupBy("ip_value").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if("is_src").alias("sent"),
        F.count_if("is_dst").alias("received"),
        F.coalesce(F.sum(F.when(F.col("is_src"), F.col("original_len"))), F.lit(0).cast("bigint")).alias(
            "bytes_sent"
        ),
    )


def address_activity(packets: DataFrame) -> DataFrame:
    """``(ip, packets, sent, received, bytes_sent)`` per IPv4 address.

    ``packets`` counts a packet once even when the address is both its
    source and destination.
    """
    return _address_counts(packets).select(
        pk.dotted_quad(F.col("ip_value")).alias("ip"), "packets", "sent", "received", "bytes_sent"
    )


def top_talkers(packets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses in most packets, ranked 1..k, ties by 32-bit address value."""
    top = _address_counts(packets).orderBy(F.desc("packets"), F.asc("ip_value")).limit(k)
    # At most k rows reach this window, so one partition is enough.
    rank = F.row_number().over(Window.orderBy(F.desc("packets"), F.asc("ip_value")))
    return top.select(
        rank.alias("rank"), pk.dotted_quad(F.col("ip_value")).alias("ip"), "packets", "sent", "received", "bytes_sent"
    )


def approx_top_talkers(packets: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses in at least ``share`` of all IPv4 packets, with estimated packet counts.

    A sketch of the most frequent addresses is filled in each task and merged,
    in one pass and without shuffling addresses. Estimates are never too low,
    and too high by less than ``error`` of all packets.
    """
    # A packet has two addresses, so at most this many can have the share. The
    # sketch is off by less than 4 / tracked of all addresses counted.
    most = math.ceil(2 / share) + 1
    tracked = 2 ** math.ceil(math.log2(8 / error))
    sketch = F.expr(f"approx_top_k(ip_value, {most}, {tracked})")
    found = _address_roles(packets).agg(sketch.alias("top"), F.count_if("is_src").alias("ipv4_packets"))
    return (
        found.select("ipv4_packets", F.inline("top"))
        .where(F.col("count") >= F.lit(share) * F.col("ipv4_packets"))
        .select(pk.dotted_quad(F.col("item")).alias("ip"), F.col("count").cast("double").alias("packets_estimate"))
    )


def host_conversations(packets: DataFrame) -> DataFrame:
    """Traffic per unordered IPv4 host pair and protocol, both directions together.

    Pairs are grouped on their 32-bit values and formatted afterwards.
    """
    ipv4 = packets.where((F.col("ether_type") == pk.ETHERTYPE_IPV4) & F.col("src_ip_value").isNotNull())
    src, dst = F.col("src_ip_value"), F.col("dst_ip_value")
    return (
        ipv4.select(
            F.least(src, dst).alias("a_value"),
            F.greatest(src, dst).alias("b_value"),
            "ip_proto",
            (src < dst).alias("_a_to_b"),
            F.col("original_len").cast("bigint").alias("original_len"),
            "ts",
        )
        .groupBy("a_value", "b_value", "ip_proto")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.count_if("_a_to_b").alias("a_to_b"),
            F.sum("original_len").alias("bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            pk.dotted_quad(F.col("a_value")).alias("ip_a"),
            pk.dotted_quad(F.col("b_value")).alias("ip_b"),
            "ip_proto",
            "packets",
            "a_to_b",
            "bytes",
            "first_ts",
            "last_ts",
        )
    )


def capture_time_span(packets: DataFrame) -> DataFrame:
    """Per capture: packets, earliest and latest record time, records out of time order.

    A record is out of order when its time is earlier than the record just
    before it in the file; the decoder carries that previous time on each
    row, so no per-capture sort or window is needed.
    """
    return packets.groupBy("capture").agg(
        F.count(F.lit(1)).alias("packets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("ts_us") < F.col("prev_ts_us")).alias("out_of_order"),
    )


def _capture_length_totals(packets: DataFrame) -> DataFrame:
    return packets.groupBy("capture").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("captured_len") < F.col("original_len")).alias("truncated"),
        F.sum(F.col("captured_len").cast("bigint")).alias("bytes_captured"),
        F.sum(F.col("original_len").cast("bigint")).alias("bytes_original"),
    )


def truncated_frame_stats(packets: DataFrame, status: DataFrame) -> DataFrame:
    """Per capture with a readable classic header: snapshot length, link type and frames cut short.

    ``status`` is the per-file status table (one row per file, with
    ``snaplen`` and ``link_type`` from the file header). Both sides of the
    join hold one row per capture.
    """
    zero = F.lit(0).cast("bigint")
    headers = status.where(F.col("snaplen").isNotNull()).select("capture", "snaplen", "link_type")
    return headers.join(_capture_length_totals(packets), "capture", "left").select(
        "capture",
        "snaplen",
        "link_type",
        F.coalesce("packets", zero).alias("packets"),
        F.coalesce("truncated", zero).alias("truncated"),
        F.coalesce("bytes_captured", zero).alias("bytes_captured"),
        F.coalesce("bytes_original", zero).alias("bytes_original"),
    )


def capture_date_totals(packets: DataFrame) -> DataFrame:
    """``(capture_date, capture, packets, bytes_captured, bytes_original)``; the date is UTC."""
    return packets.groupBy(pk.utc_date(F.col("ts")).alias("capture_date"), "capture").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.col("captured_len").cast("bigint")).alias("bytes_captured"),
        F.sum(F.col("original_len").cast("bigint")).alias("bytes_original"),
    )


def arp_address_pairs(packets: DataFrame) -> DataFrame:
    """Per (sender_ip, sender_mac) claimed in ARP: requests, replies, first and last time."""
    return (
        packets.where(F.col("arp_sender_ip").isNotNull())
        .groupBy(F.col("arp_sender_ip").alias("sender_ip"), F.col("arp_sender_mac").alias("sender_mac"))
        .agg(
            F.count_if(F.col("arp_op") == 1).alias("requests"),
            F.count_if(F.col("arp_op") == 2).alias("replies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def hourly_protocol_packets(packets: DataFrame) -> DataFrame:
    """Per (UTC hour, ip_proto): packets, bytes and the number of distinct captures.

    Captures are counted distinct in two steps (per hour, protocol and
    capture, then per hour and protocol), both with partial aggregation.
    """
    per_capture = packets.groupBy(pk.utc_floor(F.col("ts"), 3600).alias("hour"), "ip_proto", "capture").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.col("original_len").cast("bigint")).alias("bytes"),
    )
    return per_capture.groupBy("hour", "ip_proto").agg(
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("captures"),
    )


def frame_size_histogram(packets: DataFrame, bucket_bytes: int = 64) -> DataFrame:
    """Per (link_type, bucket of original_len): packets and packets cut short by the snapshot length."""
    bucket = (F.floor(F.col("original_len") / bucket_bytes) * bucket_bytes).cast("int")
    return packets.groupBy("link_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("captured_len") < F.col("original_len")).alias("truncated"),
    )


def ipv4_fragment_groups(packets: DataFrame) -> DataFrame:
    """Per fragmented IPv4 datagram: pieces seen, whether first and last arrived, payload bytes."""
    fragments = packets.where(
        (F.col("ether_type") == pk.ETHERTYPE_IPV4)
        & F.col("src_ip").isNotNull()
        & (F.col("more_fragments") | (F.col("fragment_offset") > 0))
    )
    return fragments.groupBy("src_ip", "dst_ip", "ip_id", "ip_proto").agg(
        F.count(F.lit(1)).alias("fragments"),
        F.bool_or(F.col("fragment_offset") == 0).alias("has_first"),
        F.bool_or(~F.col("more_fragments")).alias("has_last"),
        F.sum((F.col("ip_total_len") - F.col("ip_header_len")).cast("bigint")).alias("payload_bytes"),
        F.min("ts").alias("first_ts"),
    )


def _tcp_source(packets: DataFrame) -> DataFrame:
    """TCP packets with captured flags: capture, ts, src_ip (IPv4), src_ip6_bytes, syn_only, acked."""
    flags = F.col("tcp_flags")
    syn = flags.bitwiseAND(pk.TCP_SYN) != 0
    ack = flags.bitwiseAND(pk.TCP_ACK) != 0
    return packets.where((F.col("ip_proto") == pk.PROTO_TCP) & flags.isNotNull()).select(
        "capture",
        "ts",
        "src_ip",
        "src_ip6_bytes",
        (syn & ~ack).alias("syn_only"),
        ack.alias("acked"),
    )


def syn_scan_report(packets: DataFrame, min_syn: int = 100) -> DataFrame:
    """Per (capture, source) with at least ``min_syn`` SYN-without-ACK packets: counts and ratio."""
    return (
        _tcp_source(packets)
        .groupBy("capture", "src_ip", "src_ip6_bytes")
        .agg(F.count_if("syn_only").alias("syn_only"), F.count_if("acked").alias("acked"))
        .where(F.col("syn_only") >= min_syn)
        .select(
            "capture",
            F.coalesce("src_ip", pk.ipv6_text(F.col("src_ip6_bytes"))).alias("src_ip"),
            "syn_only",
            "acked",
            (F.col("syn_only") / (F.col("acked") + 1)).cast("double").alias("ratio"),
        )
    )


def syn_minute_counts(packets: DataFrame) -> DataFrame:
    """``(window_start, src_ip, syn_only, acked)`` per UTC minute and TCP source, over all captures."""
    return (
        _tcp_source(packets)
        .groupBy(pk.utc_floor(F.col("ts"), 60).alias("window_start"), "src_ip", "src_ip6_bytes")
        .agg(F.count_if("syn_only").alias("syn_only"), F.count_if("acked").alias("acked"))
        .select(
            "window_start",
            F.coalesce("src_ip", pk.ipv6_text(F.col("src_ip6_bytes"))).alias("src_ip"),
            "syn_only",
            "acked",
        )
    )


def _endpoint_order(a_value: Column, a_port: Column, b_value: Column, b_port: Column) -> Column:
    return (a_value < b_value) | ((a_value == b_value) & (a_port <= b_port))


def tcp_flow_sessions(packets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bidirectional TCP flows over IPv4, cut into sessions by silences longer than ``gap_seconds``.

    Packets of a flow that fall into the same slot of ``gap_seconds`` are
    always in one session. They are counted per slot first, partly before the
    shuffle, so that a flow's window sees one row per slot, however busy it is.
    """
    gap_us = gap_seconds * 1_000_000
    tcp = packets.where(
        (F.col("ether_type") == pk.ETHERTYPE_IPV4)
        & (F.col("ip_proto") == pk.PROTO_TCP)
        & F.col("src_port").isNotNull()
        & F.col("src_ip").isNotNull()
    )
    src_first = _endpoint_order(F.col("src_ip_value"), F.col("src_port"), F.col("dst_ip_value"), F.col("dst_port"))
    syn = F.col("tcp_flags").bitwiseAND(pk.TCP_SYN) != 0
    keyed = tcp.select(
        F.when(src_first, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("ip_a"),
        F.when(src_first, F.col("src_port")).otherwise(F.col("dst_port")).alias("port_a"),
        F.when(src_first, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("ip_b"),
        F.when(src_first, F.col("dst_port")).otherwise(F.col("src_port")).alias("port_b"),
        "ts",
        F.col("original_len").cast("bigint").alias("original_len"),
        F.coalesce(syn, F.lit(False)).alias("_syn"),
    )
    flow = ["ip_a", "port_a", "ip_b", "port_b"]
    time_us = F.unix_micros("ts")
    slots = keyed.groupBy(*flow, (time_us - F.pmod(time_us, F.lit(gap_us))).alias("_slot")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("packets"),
        F.sum("original_len").alias("bytes"),
        F.count_if("_syn").alias("syn_packets"),
    )
    in_time = Window.partitionBy(*flow).orderBy("_slot")
    silence = F.unix_micros("session_start") - F.lag(F.unix_micros("session_end")).over(in_time)
    starts = slots.withColumn("_starts", F.when(silence > gap_us, 1).otherwise(0))
    return (
        starts.withColumn("_session", F.sum("_starts").over(in_time))
        .groupBy(*flow, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
            F.sum("syn_packets").alias("syn_packets"),
        )
        .drop("_session")
    )


def header_ips_per_capture(packets: DataFrame) -> DataFrame:
    """``(capture, header_ips)``: distinct IPv4 header addresses per capture."""
    return (
        ipv4_packets(packets)
        .select("capture", F.explode(F.array("src_ip", "dst_ip")).alias("ip"))
        .distinct()
        .groupBy("capture")
        .agg(F.count(F.lit(1)).alias("header_ips"))
    )
