"""Structured Streaming jobs over files that land in a folder.

Every job reads a file stream (new files are picked up once, their offsets
kept in the query's checkpoint) and handles each micro-batch in
``foreachBatch``. A micro-batch writes only outputs named by its batch id:

* running aggregates are folded into a versioned state table
  (:mod:`trafficlens.sources.stored`): batch ``n`` reads the newest version
  not above ``n`` and writes version ``n + 1``;
* row outputs (packets, statuses, quarantined lines, per-batch sets) go to
  the partition ``batch_id=n`` of their table, replaced as a whole.

Spark re-runs a batch that was not committed to the checkpoint with the
same files and the same id, so a re-run rewrites what the lost attempt
wrote instead of adding to it: after a stop or a lost executor and a
restart on the same checkpoint, no file is counted twice or missed.

No watermark is set, so late records are never dropped: they update their
hour or minute in the state table like any other record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from trafficlens.functions import packet as pk
from trafficlens.operators import mentions as mn
from trafficlens.operators import packets as pkt
from trafficlens.operators import pageviews as ops
from trafficlens.sources import pcap, stored

PAGEVIEW_LINES_DDL = "file_name string, line string"
CAPTURE_FILES_DDL = "path string, modification_time timestamp, length bigint, content binary"

WIKI_TOTALS_SCHEMA = StructType([StructField("wiki_code", StringType()), StructField("total_views", LongType())])

HOURLY_STATE_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("hour", TimestampType()),
        StructField("ip_proto", IntegerType()),
        StructField("capture", StringType()),
        StructField("packets", LongType()),
        StructField("bytes", LongType()),
    ]
)

SYN_STATE_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("window_start", TimestampType()),
        StructField("src_ip", StringType()),
        StructField("syn_only", LongType()),
        StructField("acked", LongType()),
    ]
)


# Sources.


def file_stream(spark: SparkSession, landing: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream of rows of schema ``ddl``."""
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def capture_file_stream(spark: SparkSession, landing_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw capture files arriving under ``landing_glob``, one row per file with its bytes."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_glob).select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


# Batch-id-keyed outputs.


def write_batch_partition(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes ``df`` as partition ``batch_id`` of ``table_dir``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_dir)
    )


def read_batch_partitions(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows of a batch-partitioned table (empty before the first batch)."""
    with_batch = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(with_batch).parquet(table_dir).select(*schema.fieldNames())
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def fold_into_state(
    partial: DataFrame, table_dir: str, batch_id: int, schema: StructType, keys: list[str], sums: list[str]
) -> None:
    """Adds a batch's partial sums to the state table as version ``batch_id + 1``."""
    spark = partial.sparkSession
    previous = stored.read_version(spark, table_dir, stored.committed_version(spark, table_dir, batch_id), schema)
    merged = (
        previous.unionByName(partial.select(*schema.fieldNames()))
        .groupBy(*keys)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
        .select(*schema.fieldNames())
    )
    stored.write_version(merged, table_dir, batch_id + 1)


def fold_into_day_state(
    partial: DataFrame, table_dir: str, batch_id: int, schema: StructType, keys: list[str], sums: list[str]
) -> None:
    """Like :func:`fold_into_state` for a state table with a ``day`` column.

    Only the days present in the batch are read, merged and written, so a
    micro-batch costs what its own days hold, not the whole history.
    """
    spark = partial.sparkSession
    partial = partial.select(*schema.fieldNames())
    touched = partial.select("day").distinct()
    previous = stored.read_days(spark, table_dir, schema, at_most=batch_id).join(touched, "day", "left_semi")
    merged = (
        previous.unionByName(partial)
        .groupBy(*keys)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
        .select(*schema.fieldNames())
    )
    stored.write_days(merged, table_dir, batch_id + 1)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Page-view totals.


def start_wiki_totals_stream(lines: DataFrame, work: str, once: bool = False) -> StreamingQuery:
    """Keeps ``{work}/totals`` equal to the wiki totals of every line seen so far.

    ``lines`` is a stream of ``(file_name, line)``. Rejected lines never
    fail the stream; they go to ``{work}/quarantine`` with their reason,
    and each batch's counts of them to ``{work}/quarantine_report``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = batch.persist()
        write_batch_partition(ops.rejected_lines(classified), f"{work}/quarantine", batch_id)
        write_batch_partition(ops.rejection_report(classified), f"{work}/quarantine_report", batch_id)
        partial = ops.wiki_totals(ops.parse_pageviews(classified))
        fold_into_state(partial, f"{work}/totals", batch_id, WIKI_TOTALS_SCHEMA, ["wiki_code"], ["total_views"])
        classified.unpersist()

    return _start(lines, handle, f"{work}/checkpoint", once)


def read_stream_wiki_totals(spark: SparkSession, work: str) -> DataFrame:
    return stored.read_current(spark, f"{work}/totals", WIKI_TOTALS_SCHEMA)


def read_stream_quarantine(spark: SparkSession, work: str) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in ("file_name", "line", "reject_reason")])
    return read_batch_partitions(spark, f"{work}/quarantine", schema)


def read_quarantine_report(spark: SparkSession, work: str) -> DataFrame:
    """``(batch_id, reject_reason, line_count, batch_lines)`` of every batch with rejected lines."""
    schema = StructType(
        [
            StructField("batch_id", LongType()),
            StructField("reject_reason", StringType()),
            StructField("line_count", LongType()),
            StructField("batch_lines", LongType()),
        ]
    )
    return read_batch_partitions(spark, f"{work}/quarantine_report", schema)


# Capture ingest.


def start_capture_ingest_stream(files: DataFrame, work: str, once: bool = False) -> StreamingQuery:
    """Appends decoded packets to ``{work}/packets`` and file statuses to ``{work}/status``.

    Files are decoded permissively, so a damaged file gives the records
    read before the damage and a status row saying what happened.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(pcap.read_packets(batch, "permissive").drop("payload"), f"{work}/packets", batch_id)
        write_batch_partition(pcap.capture_status(batch), f"{work}/status", batch_id)

    return _start(files, handle, f"{work}/checkpoint", once)


def read_ingested_status(spark: SparkSession, work: str) -> DataFrame:
    schema = StructType(
        [
            StructField("capture", StringType()),
            StructField("status", StringType()),
            StructField("packet_count", LongType()),
        ]
    )
    return read_batch_partitions(spark, f"{work}/status", schema)


def read_ingested_packets(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/packets").drop("batch_id")


# Packets per hour and protocol.


def start_hourly_protocol_stream(files: DataFrame, work: str, once: bool = False) -> StreamingQuery:
    """Keeps ``{work}/hourly`` current with packets and bytes per hour, protocol and capture."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(pcap.capture_status(batch), f"{work}/status", batch_id)
        packets = pcap.read_packets(batch, "permissive")
        partial = packets.groupBy(pk.utc_floor(F.col("ts"), 3600).alias("hour"), "ip_proto", "capture").agg(
            F.count(F.lit(1)).alias("packets"), F.sum(F.col("original_len").cast("bigint")).alias("bytes")
        )
        partial = partial.withColumn("day", pk.utc_date(F.col("hour")))
        keys = ["day", "hour", "ip_proto", "capture"]
        fold_into_day_state(partial, f"{work}/hourly", batch_id, HOURLY_STATE_SCHEMA, keys, ["packets", "bytes"])

    return _start(files, handle, f"{work}/checkpoint", once)


def read_hourly_protocol(spark: SparkSession, work: str) -> DataFrame:
    """``(hour, ip_proto, packets, bytes, captures)`` from the current state."""
    state = stored.read_days(spark, f"{work}/hourly", HOURLY_STATE_SCHEMA)
    return state.groupBy("hour", "ip_proto").agg(
        F.sum("packets").cast("bigint").alias("packets"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("captures"),
    )


# SYN alerts.


def start_syn_alert_stream(files: DataFrame, work: str, min_syn: int = 100, once: bool = False) -> StreamingQuery:
    """Keeps per-minute SYN counts in ``{work}/syn``, partitioned by day.

    The alerts are the state rows at or above ``min_syn``
    (:func:`read_syn_alerts`); a batch rewrites only the days its packets
    fall on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        packets = pcap.read_packets(batch, "permissive")
        partial = pkt.syn_minute_counts(packets).withColumn("day", pk.utc_date(F.col("window_start")))
        keys = ["day", "window_start", "src_ip"]
        fold_into_day_state(partial, f"{work}/syn", batch_id, SYN_STATE_SCHEMA, keys, ["syn_only", "acked"])

    return _start(files, handle, f"{work}/checkpoint", once)


def read_syn_alerts(spark: SparkSession, work: str, min_syn: int = 100) -> DataFrame:
    """``(window_start, src_ip, syn_only, acked)`` of every minute and source at or above ``min_syn``."""
    state = stored.read_days(spark, f"{work}/syn", SYN_STATE_SCHEMA)
    return state.where(F.col("syn_only") >= min_syn).select("window_start", "src_ip", "syn_only", "acked")


# Capture report over decoded text.


def start_capture_text_stream(dumps: DataFrame, work: str, once: bool = False) -> StreamingQuery:
    """Keeps per-capture address and protocol sets and the protocol pair counts current.

    Each batch stores its own distinct ``(capture, ip)`` and
    ``(capture, protocol)`` rows; sets are their distinct union over all
    batches, so a repeated row changes nothing. The report is recomputed
    from the sets, which are far smaller than the text, after every batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_partition(mn.text_addresses(batch), f"{work}/ips", batch_id)
        write_batch_partition(mn.text_protocols(batch), f"{work}/protocols", batch_id)
        stored.write_version(_text_report(spark, work), f"{work}/report", batch_id + 1)

    return _start(dumps, handle, f"{work}/checkpoint", once)


_IP_SET_SCHEMA = StructType([StructField("capture", StringType()), StructField("ip", StringType())])
_PROTOCOL_SET_SCHEMA = StructType([StructField("capture", StringType()), StructField("protocol", StringType())])
_REPORT_SCHEMA = StructType([StructField("protocol", StringType()), StructField("pair_count", LongType())])


def _text_report(spark: SparkSession, work: str) -> DataFrame:
    ips = read_batch_partitions(spark, f"{work}/ips", _IP_SET_SCHEMA).distinct()
    protocols = read_batch_partitions(spark, f"{work}/protocols", _PROTOCOL_SET_SCHEMA).distinct()
    return mn.protocol_pair_counts(mn.ip_protocol_pairs(ips, protocols))


def read_text_report(spark: SparkSession, work: str) -> DataFrame:
    return stored.read_current(spark, f"{work}/report", _REPORT_SCHEMA)
