"""Capture batch jobs: the capture report, address export and stored loads.

The capture report answers three questions about a set of captures: which
addresses appear (in captures that also show a known protocol), how many
distinct ones there are, and how the protocols rank by *pair count*, the
number of (address, protocol) pairs formed within each capture and summed
over captures. It runs from binary captures (addresses from IPv4 headers
and ARP, protocols from the IP protocol number) or from decoded text
(addresses and protocol names found by pattern).

Both routes first reduce their input to per-capture *value sets*, the
distinct ``(capture, kind, value)`` rows, and write them once to the job's
work folder. All three results are then read from that small table, so
the captures are decoded once; file statuses come from record lengths alone. The pair product itself is never built: a
protocol's pair count is the sum of the address-set sizes of the captures
that show it, which needs one row per capture and protocol.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from trafficlens.functions import packet as pk
from trafficlens.functions import payloads
from trafficlens.functions import text as tx
from trafficlens.operators import connections as cn
from trafficlens.operators import mentions as mn
from trafficlens.operators import packets as pkt
from trafficlens.session import new_work_folder
from trafficlens.sources import capture_output, pcap, stored, tables, text_sinks

KIND_IP = "ip"
KIND_PROTOCOL = "protocol"
KIND_STATUS = "status"

SETS_DDL = "kind string, capture string, value string, status string, packet_count bigint"


def packet_values(files: DataFrame, with_payloads: bool = False, formats: tuple[str, ...] = (pcap.PCAP,)) -> DataFrame:
    """Distinct ``(kind, capture, value)`` of capture files, decoding permissively.

    A capture's addresses are the IPv4 header addresses of its IPv4 packets
    and the sender and target addresses of its ARP packets; its protocols
    are the names of the IP protocol numbers (TCP, UDP, ICMP for ICMP and
    ICMPv6). ``with_payloads`` adds what patterns find in the names,
    addresses and object ids of DNS and SNMP messages over UDP, which a text
    decoder prints too.
    """
    packets = (pcap.read_printed_packets if with_payloads else pcap.read_packets)(files, "permissive", formats)
    ipv4 = (F.col("ether_type") == pk.ETHERTYPE_IPV4) & F.col("src_ip").isNotNull()
    addresses = F.filter(
        F.array(
            F.when(ipv4, F.col("src_ip")),
            F.when(ipv4, F.col("dst_ip")),
            F.col("arp_sender_ip"),
            F.col("arp_target_ip"),
        ),
        lambda a: a.isNotNull(),
    )

    def tagged(kind: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    found = [tagged(KIND_IP, addresses), tagged(KIND_PROTOCOL, F.array_compact(F.array(pk.protocol_name(F.col("ip_proto")))))]
    if with_payloads:
        texts = F.coalesce("texts", F.lit(""))
        found += [tagged(KIND_IP, tx.ip_matches(texts)), tagged(KIND_PROTOCOL, tx.protocol_matches(texts))]
    values = packets.select("capture", F.explode(F.array_distinct(F.concat(*found))).alias("_v"))
    return values.select("_v.kind", "capture", "_v.value").distinct()


def packet_value_sets(files: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Value sets (:func:`packet_values`) and file statuses of capture files, in the layout of :data:`SETS_DDL`."""
    sets = packet_values(files, with_payloads).select(
        "kind", "capture", "value", F.lit(None).cast("string").alias("status"), F.lit(None).cast("bigint").alias("packet_count")
    )
    status = pcap.capture_status(files).select(
        F.lit(KIND_STATUS).alias("kind"), "capture", F.lit(None).cast("string").alias("value"), "status", "packet_count"
    )
    return sets.unionByName(status)


def text_value_sets(dumps: DataFrame) -> DataFrame:
    """Value sets from decoded text: dotted quads and protocol names matched in each capture's lines."""
    ips = F.transform(tx.ip_matches(F.col("text")), lambda a: F.struct(F.lit(KIND_IP).alias("kind"), a.alias("value")))
    protocols = F.transform(
        tx.protocol_matches(F.col("text")), lambda p: F.struct(F.lit(KIND_PROTOCOL).alias("kind"), p.alias("value"))
    )
    return (
        dumps.select("capture", F.explode(F.concat(ips, protocols)).alias("_v"))
        .select("_v.kind", "capture", "_v.value")
        .distinct()
        .select(
            "kind",
            "capture",
            "value",
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("bigint").alias("packet_count"),
        )
    )


def report_from_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(distinct_ips, ip_count, ranking)`` from a value-set table.

    * ``distinct_ips``: ``(ip)``, addresses of captures that show at least one protocol;
    * ``ip_count``: one row, ``ip_count``, their exact number;
    * ``ranking``: ``(position, protocol, pair_count)``, largest count first,
      ties by protocol name.
    """
    addresses = sets.where(F.col("kind") == KIND_IP).select("capture", F.col("value").alias("ip"))
    protocols = sets.where(F.col("kind") == KIND_PROTOCOL).select("capture", F.col("value").alias("protocol"))
    with_protocol = protocols.select("capture").distinct()
    distinct_ips = addresses.join(with_protocol, "capture", "left_semi").select("ip").distinct()
    ip_count = distinct_ips.agg(F.count(F.lit(1)).alias("ip_count"))
    per_capture = addresses.groupBy("capture").agg(F.count(F.lit(1)).alias("ips"))
    counts = protocols.join(per_capture, "capture").groupBy("protocol").agg(F.sum("ips").alias("pair_count"))
    return distinct_ips, ip_count, mn.rank_protocols(counts)


def run_capture_report(sets: DataFrame, work: str, show: bool = True) -> DataFrame:
    """Writes the value sets to ``work``, then the report's results; returns the ranking.

    Written below ``work``: ``sets`` (with file statuses when the sets came
    from binary captures), ``distinct_ips`` and ``ranking``. With ``show``
    the first 20 rows of each result are printed with every cell in full.
    """
    spark = sets.sparkSession
    sets.write.partitionBy("kind").parquet(f"{work}/sets")
    written = spark.read.schema(SETS_DDL).parquet(f"{work}/sets")
    distinct_ips, ip_count, ranking = report_from_sets(written)
    distinct_ips.write.parquet(f"{work}/distinct_ips")
    ranking.write.parquet(f"{work}/ranking")
    ips = spark.read.parquet(f"{work}/distinct_ips")
    ranked = spark.read.parquet(f"{work}/ranking")
    if show:
        status = written.where(F.col("kind") == KIND_STATUS).select("capture", "status", "packet_count")
        mn.show_uncut(status.orderBy("capture"))
        mn.show_uncut(ips.orderBy("ip"))
        mn.show_uncut(ip_count)
        mn.show_uncut(ranked.orderBy("position"))
    return ranked.select(F.col("position").cast("int"), "protocol", F.col("pair_count").cast("bigint"))


def capture_report_job(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The capture report from the binary captures of a data folder, decoding permissively."""
    sets = packet_value_sets(tables.capture_files(spark, folder))
    return run_capture_report(sets, new_work_folder(spark, "capture_report"), show)


def printed_capture_report_job(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The capture report from binary captures, with all addresses that a text decoder would print.

    Besides header and ARP addresses these are the answers of DNS messages
    and dotted quads within names and SNMP object ids.
    """
    sets = packet_value_sets(tables.capture_files(spark, folder), with_payloads=True)
    return run_capture_report(sets, new_work_folder(spark, "printed_capture_report"), show)


def capture_text_report_job(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The capture report from the decoded text dumps of a data folder."""
    sets = text_value_sets(tables.capture_dumps(spark, folder))
    return run_capture_report(sets, new_work_folder(spark, "capture_text_report"), show)


# Audit of decoded text against the captures it came from.


def audit_capture_text(files: DataFrame, dumps: DataFrame, work: str) -> DataFrame:
    """Compares the addresses of captures with those in their decoded text, one row per capture on either side.

    ``status`` is ``no_text``, ``no_binary``, ``same`` or ``differs``, and
    ``missing_lines`` counts the gaps in the text's line numbers. The
    addresses that only one side holds are written to
    ``{work}/one_sided`` as ``(capture, ip, side)``.
    """
    spark = files.sparkSession
    found = packet_values(files, with_payloads=True, formats=pcap.ALL_FORMATS).where(F.col("kind") == KIND_IP)
    binary = found.select("capture", F.col("value").alias("ip"), F.lit(True).alias("in_binary"), F.lit(False).alias("in_text"))
    text = mn.text_addresses(dumps).select("capture", "ip", F.lit(False).alias("in_binary"), F.lit(True).alias("in_text"))
    either = binary.unionByName(text).groupBy("capture", "ip").agg(F.bool_or("in_binary").alias("in_binary"), F.bool_or("in_text").alias("in_text"))
    either.write.parquet(f"{work}/addresses")
    either = spark.read.schema(either.schema).parquet(f"{work}/addresses")

    listed = files.select(F.col("path").alias("capture"), F.lit(True).alias("has_binary")).distinct()
    lines = dumps.where(F.col("line_no") >= 1).select("capture", "line_no").distinct().groupBy("capture")
    texts = dumps.select("capture").distinct().join(
        lines.agg((F.max("line_no") - F.count(F.lit(1))).alias("missing_lines")), "capture", "left"
    )
    texts = texts.select("capture", F.coalesce("missing_lines", F.lit(0)).alias("missing_lines"))
    captures = listed.join(texts, "capture", "full")

    both = captures.where(F.col("has_binary") & F.col("missing_lines").isNotNull())
    side = F.when(F.col("in_binary"), "binary").otherwise("text").alias("side")
    one_sided = either.where(F.col("in_binary") != F.col("in_text")).join(both, "capture", "left_semi")
    one_sided.select("capture", "ip", side).write.parquet(f"{work}/one_sided")

    b, t = F.col("in_binary"), F.col("in_text")
    counts = either.groupBy("capture").agg(
        F.count_if(b).alias("b"), F.count_if(t).alias("t"), F.count_if(b & ~t).alias("only_b"), F.count_if(t & ~b).alias("only_t")
    )
    has_binary, has_text = F.col("has_binary").isNotNull(), F.col("missing_lines").isNotNull()

    def count(name: str, where: Column) -> Column:
        return F.when(where, F.coalesce(name, F.lit(0)))

    only_b, only_t = count("only_b", has_binary & has_text), count("only_t", has_binary & has_text)
    return captures.join(counts, "capture", "left").select(
        "capture",
        F.when(~has_text, "no_text").when(~has_binary, "no_binary").when(only_b + only_t == 0, "same").otherwise("differs").alias("status"),
        count("b", has_binary).alias("binary_ips"), count("t", has_text).alias("text_ips"),
        only_b.alias("only_binary"), only_t.alias("only_text"), "missing_lines",
    )


def capture_text_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "capture_text_audit")
    return audit_capture_text(tables.trace_files(spark, folder), tables.trace_dumps(spark, folder), work)


# Traffic by name.


def run_domain_traffic(files: DataFrame, work: str) -> DataFrame:
    """Packets and bytes per domain name over ``files``; see :func:`trafficlens.operators.connections.domain_traffic`.

    The captures are decoded once, into a table below ``work``.
    """
    packets = pcap.decode(files, "permissive", pcap.ALL_FORMATS, (payloads.DNS_PORT,))
    packets = packets.select(
        "capture", "packet_no", "ts_us", "src_ip_value", "dst_ip_value", "ip_proto", "src_port", "dst_port", "original_bytes", "payload"
    )
    packets.write.parquet(f"{work}/packets")
    stored_packets = files.sparkSession.read.schema(packets.schema).parquet(f"{work}/packets")
    answers = cn.dns_answers(stored_packets.withColumn("ts", F.timestamp_micros("ts_us")))
    return cn.domain_traffic(stored_packets.drop("payload"), answers)


def domain_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_domain_traffic(tables.trace_files(spark, folder), new_work_folder(spark, "domain_traffic"))


# Packets of suspicious hosts.


def export_suspect_packets(files: DataFrame, work: str, min_attempts: int = 20) -> DataFrame:
    """Saves all packets of clients whose connection attempts mostly go unanswered, a capture file for each.

    The files are written to ``{work}/captures``, named by address. A first
    pass over the captures finds the suspects from header fields. In the
    second, only packets that may be theirs leave the task that reads them.
    Returns one row per suspect: the captures that hold its packets, their
    number, size and times.
    """
    spark = files.sparkSession
    suspects = cn.unanswered_clients(pcap.decode(files, "permissive", pcap.ALL_FORMATS), min_attempts)
    suspects.write.parquet(f"{work}/suspects")
    suspects = spark.read.schema(suspects.schema).parquet(f"{work}/suspects")

    datagrams = pcap.read_datagrams(files, pcap.address_slots(suspects, "client_value"))
    ends = F.explode(F.array_distinct(F.array("src_ip_value", "dst_ip_value"))).alias("client_value")
    theirs = datagrams.select("*", ends).join(suspects, "client_value")
    written = capture_output.write_capture_files(theirs.withColumn("ip", pk.dotted_quad(F.col("client_value"))), f"{work}/captures")
    written.write.parquet(f"{work}/written")
    return (
        spark.read.schema(written.schema).parquet(f"{work}/written")
        .groupBy(F.col("ip").alias("suspect_ip"))
        .agg(
            F.count_distinct("capture").alias("captures"),
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
            F.timestamp_micros(F.min("first_us")).alias("first_ts"),
            F.timestamp_micros(F.max("last_us")).alias("last_ts"),
        )
    )


def suspect_packets_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_suspect_packets(tables.trace_files(spark, folder), new_work_folder(spark, "suspect_packets_export"))


# Address export.


def run_endpoint_export(files: DataFrame, output: str, status_output: str, mode: str = "strict") -> DataFrame:
    """Writes every IPv4 endpoint address of ``files`` to ``output``, one per line.

    ``strict`` fails on any damaged or unsupported capture; ``skip`` leaves
    such files out and writes every file's status to ``status_output``.
    ``output`` is replaced. Returns the written addresses read back.
    """
    if mode != "strict":
        pcap.capture_status(files).write.mode("overwrite").parquet(status_output)
    text_sinks.write_ip_list(pkt.endpoint_ips(pkt.ipv4_packets(pcap.read_packets(files, mode))), output)
    return text_sinks.read_ip_list(files.sparkSession, output)


def endpoint_ip_export_job(spark: SparkSession, folder: str, mode: str = "strict") -> DataFrame:
    work = new_work_folder(spark, "endpoint_ip_export")
    return run_endpoint_export(tables.capture_files(spark, folder), f"{work}/ip_list", f"{work}/status", mode)


def ip_list_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the endpoint addresses of a data folder's captures as text and reads them back."""
    output = f"{new_work_folder(spark, 'ip_list_sink')}/ip_list"
    packets = pcap.read_packets(tables.capture_files(spark, folder), "permissive")
    text_sinks.write_ip_list(pkt.endpoint_ips(pkt.ipv4_packets(packets)), output)
    return text_sinks.read_ip_list(spark, output)


# Stored packets.


STATUS_SCHEMA = StructType(
    [StructField("capture", StringType()), StructField("status", StringType()), StructField("packet_count", LongType())]
)
PACKET_SIZES_SCHEMA = StructType(
    [
        StructField("capture_date", DateType()),
        StructField("capture", StringType()),
        StructField("captured_len", IntegerType()),
        StructField("original_len", IntegerType()),
    ]
)


def load_packets(files: DataFrame, table_dir: str, status_dir: str) -> None:
    """Decodes ``files`` permissively into the packets table and the status table.

    Packets are stored by ``capture_date``, the UTC date of the packet. A
    capture loaded again replaces all its packets, on every date, and its status.
    """
    captures = files.select(F.col("path").cast("string").alias("capture"))
    packets = pcap.read_packets(files, "permissive").select(*pk.PACKET_COLUMNS, pk.utc_date(F.col("ts")).alias("capture_date"))
    stored.replace_sources(packets.hint("rebalance", F.col("capture_date")), table_dir, captures, ("capture_date",))
    stored.replace_sources(pcap.capture_status(files), status_dir, captures)


def stored_capture_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """``(capture, status, packet_count)`` of every capture loaded."""
    return stored.read_sources(spark, status_dir, STATUS_SCHEMA, "capture")


def stored_packet_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(capture_date, capture, packets, bytes_captured, bytes_original)`` over the stored packets."""
    return (
        stored.read_sources(spark, table_dir, PACKET_SIZES_SCHEMA, "capture")
        .groupBy("capture_date", "capture")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum(F.col("captured_len").cast("bigint")).alias("bytes_captured"),
            F.sum(F.col("original_len").cast("bigint")).alias("bytes_original"),
        )
    )


def capture_packets_load_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "capture_packets_load")
    load_packets(tables.capture_files(spark, folder), f"{work}/packets", f"{work}/status")
    return stored_packet_totals(spark, f"{work}/packets")


# De-duplicated dump lines.

DUMP_SCHEMA = StructType(
    [StructField("capture", StringType()), StructField("line_no", LongType()), StructField("text", StringType())]
)


DELIVERED_SCHEMA = StructType([*DUMP_SCHEMA.fields, StructField("delivery", StringType())])


def read_dump_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(capture, line_no, text)`` of the keyed table at ``table_dir``."""
    return stored.read_sources(spark, table_dir, DELIVERED_SCHEMA, "delivery").select(*DUMP_SCHEMA.fieldNames())


def merge_dump_lines(dumps: DataFrame, table_dir: str) -> DataFrame:
    """Merges decoded lines into the keyed table at ``table_dir``, one row per (capture, line_no).

    Rows agreeing on the key are copies, so any one is kept. Only lines that
    the table lacks are written, as a delivery of their own, so a load costs
    what it adds, and loading the same lines again adds nothing.
    """
    spark = dumps.sparkSession
    new, kept = dumps.select("capture", "line_no", "text").dropDuplicates(["capture", "line_no"]), read_dump_lines(spark, table_dir)
    same_key = new["capture"].eqNullSafe(kept["capture"]) & new["line_no"].eqNullSafe(kept["line_no"])
    delivery = F.lit(uuid.uuid4().hex).alias("delivery")
    added = new.join(kept, same_key, "left_anti").select("*", delivery)
    stored.replace_sources(added, table_dir, spark.range(1).select(delivery))
    return read_dump_lines(spark, table_dir)


def dump_lines_dedup_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads a data folder's dump lines twice into a fresh keyed table; the second load changes nothing."""
    table_dir = f"{new_work_folder(spark, 'dump_lines_load')}/lines"
    dumps = tables.capture_dumps(spark, folder)
    merge_dump_lines(dumps, table_dir)
    return merge_dump_lines(dumps, table_dir)
