"""Capture queries over a data folder's ``capture_files`` and ``capture_dumps`` tables.

Binary captures are decoded where they are read
(:mod:`trafficlens.sources.pcap`), permissively, so damaged files give what
was read before the damage. Text queries work on the decoded dump lines with regular
expressions that run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import connections as cn
from trafficlens.operators import mentions as mn
from trafficlens.operators import packets as pkt
from trafficlens.functions import packet as pk
from trafficlens.functions import payloads
from trafficlens.session import new_work_folder
from trafficlens.sources import pcap, tables


def _packets(spark: SparkSession, folder: str, mode: str = "permissive") -> DataFrame:
    return pcap.read_packets(tables.capture_files(spark, folder), mode)


def _dumps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.capture_dumps(spark, folder)


# Binary captures.


def capture_files_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture file path; content is pruned from the scan."""
    return pcap.list_captures(tables.read_table(spark, folder, tables.CAPTURE_FILES))


def pcap_packets_scan(spark: SparkSession, folder: str, mode: str = "strict") -> DataFrame:
    """One row per record of every capture.

    ``strict``, the default, fails the job on any damaged or unsupported
    file; ``skip`` leaves such files out whole (:func:`pcap_tolerant_scan`
    reports them).
    """
    return _packets(spark, folder, mode).select(*pk.PACKET_COLUMNS)


def pcap_tolerant_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Status and number of whole records of every capture, damaged ones included.

    The packets of these records are written below the session's work folder.
    """
    packets = _packets(spark, folder).select(*pk.PACKET_COLUMNS)
    packets.write.parquet(f"{new_work_folder(spark, 'pcap_tolerant_scan')}/packets")
    return pcap.capture_status(tables.capture_files(spark, folder))


def ipv4_packets_filter(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.ipv4_packets(_packets(spark, folder))


def endpoint_ips(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.endpoint_ips(pkt.ipv4_packets(_packets(spark, folder)))


def protocol_packet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.protocol_packet_counts(_packets(spark, folder))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.top_talkers(_packets(spark, folder), k=20)


def approx_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.approx_top_talkers(_packets(spark, folder), share=0.01)


def host_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.host_conversations(_packets(spark, folder))


def capture_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.capture_time_span(_packets(spark, folder))


def truncated_frame_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.truncated_frame_stats(_packets(spark, folder), pcap.file_headers(tables.capture_files(spark, folder)))


def arp_address_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.arp_address_pairs(_packets(spark, folder))


def hourly_protocol_packets(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.hourly_protocol_packets(_packets(spark, folder))


def frame_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.frame_size_histogram(_packets(spark, folder))


def ipv4_fragment_groups(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.ipv4_fragment_groups(_packets(spark, folder))


def tcp_flow_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return pkt.tcp_flow_sessions(_packets(spark, folder))


def syn_scan_report(spark: SparkSession, folder: str, min_syn: int = 100) -> DataFrame:
    return pkt.syn_scan_report(_packets(spark, folder), min_syn)


def distinct_ips_per_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses per capture from packet headers and from decoded text, side by side."""
    zero = F.lit(0).cast("bigint")
    files = tables.capture_files(spark, folder)
    header = pkt.header_ips_per_capture(pcap.read_packets(files, "permissive"))
    header_all = (
        files.select(F.col("path").alias("capture"))
        .join(header, "capture", "left")
        .select("capture", F.coalesce("header_ips", zero).alias("header_ips"))
    )
    text = mn.text_addresses(_dumps(spark, folder)).groupBy("capture").agg(F.count(F.lit(1)).alias("text_ips"))
    listed = _dumps(spark, folder).select("capture").distinct()
    text_all = listed.join(text, "capture", "left").select("capture", F.coalesce("text_ips", zero).alias("text_ips"))
    return header_all.join(text_all, "capture", "full").select("capture", "header_ips", "text_ips")


# Captures of whole conversations, classic or pcapng.


def _trace_packets(spark: SparkSession, folder: str, payload_ports: tuple[int, ...] = ()) -> DataFrame:
    return pcap.read_packets(tables.trace_files(spark, folder), "permissive", pcap.ALL_FORMATS, payload_ports)


def pcapng_packets_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per packet of every pcapng capture; files of other formats give none."""
    packets = pcap.read_packets(tables.trace_files(spark, folder), "permissive", (pcap.PCAPNG,))
    return packets.select(
        "capture", "packet_no", "interface_id", "ts", "ether_type", "src_ip", "dst_ip", "ip_proto",
        F.col("captured_bytes").alias("captured_len"), F.col("original_bytes").alias("original_len"),
    )


def dns_answer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every IPv4 address in the answers of DNS responses, with the name asked for and the record's own."""
    answers = cn.dns_answers(_trace_packets(spark, folder, (payloads.DNS_PORT,)))
    return answers.select("capture", "packet_no", "answer_no", "ts", "query_name", "record_name", "ip", "ttl")


def dns_lookup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes and response times of DNS lookups per domain name."""
    return cn.dns_lookups(_trace_packets(spark, folder, (payloads.DNS_PORT,)))


def tcp_handshake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Answered and completed TCP connection attempts per server and port."""
    return cn.tcp_handshakes(_trace_packets(spark, folder))


# Decoded text.


def ip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mn.ip_mentions(_dumps(spark, folder))


def protocol_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mn.protocol_mentions(_dumps(spark, folder))


def _text_pairs(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder)
    return mn.ip_protocol_pairs(mn.text_addresses(dumps), mn.text_protocols(dumps))


def capture_value_sets(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder)
    return mn.value_sets(dumps, mn.text_addresses(dumps), mn.text_protocols(dumps))


def ip_protocol_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _text_pairs(spark, folder)


def capture_pair_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return mn.pair_arrays(_dumps(spark, folder), _text_pairs(spark, folder))


def ip_protocol_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return mn.flatten_pairs(capture_pair_arrays(spark, folder))


def distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    return mn.distinct_ips(_text_pairs(spark, folder))


def distinct_ip_count(spark: SparkSession, folder: str) -> DataFrame:
    return mn.distinct_ip_count(_text_pairs(spark, folder))


def approx_distinct_ip_count(spark: SparkSession, folder: str) -> DataFrame:
    return mn.approx_distinct_ip_count(_text_pairs(spark, folder))


def protocol_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mn.protocol_pair_counts(_text_pairs(spark, folder))


def protocol_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return mn.rank_protocols(mn.protocol_pair_counts(_text_pairs(spark, folder)))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Prints and returns the first 20 distinct addresses of the pair table, in address-text order."""
    rows = mn.preview(mn.distinct_ips(_text_pairs(spark, folder)), ["ip"], 20)
    mn.show_uncut(rows)
    return rows


def invalid_ip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mn.invalid_ip_mentions(mn.ip_mentions(_dumps(spark, folder)))


def capture_dump_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mn.dump_summary(_dumps(spark, folder))


# Reference SQL (DuckDB dialect) over a view named ``capture_dumps``, a
# restatement of the text queries that tests compare with the Spark plans.

_TEXT_PAIRS_SQL = r"""
WITH addresses AS (
  SELECT DISTINCT capture, unnest(regexp_extract_all(text, '\b(?:\d{1,3}\.){3}\d{1,3}\b')) AS ip FROM capture_dumps
), protocols AS (
  SELECT DISTINCT capture, unnest(regexp_extract_all(text, 'TCP|UDP|ICMP|QUIC')) AS protocol FROM capture_dumps
), pairs AS (
  SELECT a.capture, a.ip, p.protocol FROM addresses a JOIN protocols p ON a.capture = p.capture
)"""

DISTINCT_IP_COUNT_SQL = _TEXT_PAIRS_SQL + """
SELECT count(DISTINCT ip) AS ip_count FROM pairs"""

DISTINCT_IPS_SQL = _TEXT_PAIRS_SQL + """
SELECT DISTINCT ip FROM pairs"""

PROTOCOL_PAIR_COUNTS_SQL = _TEXT_PAIRS_SQL + """
SELECT protocol, count(*) AS pair_count FROM pairs GROUP BY protocol"""

IP_PROTOCOL_PAIRS_SQL = _TEXT_PAIRS_SQL + """
SELECT capture, ip, protocol FROM pairs"""

PROTOCOL_MENTIONS_SQL = """
WITH lines AS (SELECT DISTINCT capture, line_no, text FROM capture_dumps)
SELECT capture, protocol, count(*) AS mention_count
FROM (SELECT capture, unnest(regexp_extract_all(text, 'TCP|UDP|ICMP|QUIC')) AS protocol FROM lines)
GROUP BY capture, protocol"""

CAPTURE_DUMP_SUMMARY_SQL = """
WITH per_line AS (
  SELECT capture, line_no, count(*) AS copies, max(CASE WHEN contains(text, '[|') THEN 1 ELSE 0 END) AS truncated
  FROM capture_dumps GROUP BY capture, line_no
)
SELECT capture, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       max(line_no) AS max_line_no, CAST(sum(truncated) AS BIGINT) AS truncated_lines
FROM per_line GROUP BY capture"""

_LINE_MATCHES_SQL = r"""
WITH lines AS (SELECT DISTINCT capture, line_no, text FROM capture_dumps),
matches AS (
  SELECT capture, line_no, regexp_extract_all(text, '\b(?:\d{1,3}\.){3}\d{1,3}\b') AS ips FROM lines
), mentions AS (
  SELECT capture, line_no, CAST(generate_subscripts(ips, 1) AS INTEGER) AS match_no, unnest(ips) AS ip FROM matches
)"""

IP_MENTIONS_SQL = _LINE_MATCHES_SQL + """
SELECT capture, line_no, match_no, ip FROM mentions"""

INVALID_IP_MENTIONS_SQL = _LINE_MATCHES_SQL + r"""
SELECT capture, count(*) AS mentions, count(DISTINCT ip) AS distinct_mentions,
       count(*) FILTER (WHERE NOT regexp_full_match(ip,
         '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}'))
         AS invalid
FROM mentions GROUP BY capture"""

PROTOCOL_RANKING_SQL = _TEXT_PAIRS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, protocol) AS INTEGER) AS position, protocol, count(*) AS pair_count
FROM pairs GROUP BY protocol"""
