"""Capture files as Spark tables of packets.

A task reads the captures of its own part of the input, cuts them into
packets and takes the header fields out of the frames
(:mod:`trafficlens.functions.headers`). Frames never leave the task: what
reaches Spark are numbers, so no exchange carries the content of a file.

The input of every function is a table of files with a column ``path``. If it
has a column ``content`` too, that is read; otherwise the file itself is, a
bounded piece at a time, so files may be larger than a table cell or a
worker's memory (:func:`list_capture_files`).

File statuses:

``ok``          a complete file, header-only files included;
``truncated``   ends inside a record header or body; earlier records are kept;
``empty``       shorter than the 24-byte file header;
``unsupported`` a pcapng file where only classic captures are asked for, or a
                link type other than Ethernet (1), raw IP (101) or Linux
                cooked (113);
``invalid``     any other leading bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trafficlens.functions import headers
from trafficlens.functions import packet as pk
from trafficlens.functions.payloads import DNS_PORT, SNMP_PORTS, payload_texts
from trafficlens.sources import capture_records, files
from trafficlens.sources.capture_records import NO_TIME, PCAP, PCAPNG, Packets, Summary, open_capture

# Shipping these modules' functions by value lets executors run them without
# the package being installed there.
for _module in (sys.modules[__name__], capture_records, files, headers):
    cloudpickle.register_pickle_by_value(_module)

ALL_FORMATS = (PCAP, PCAPNG)

PACKET_SCHEMA = pa.schema(
    [
        ("capture", pa.string()),
        ("packet_no", pa.int64()),
        ("interface_id", pa.int64()),
        ("ts_us", pa.int64()),
        ("prev_ts_us", pa.int64()),
        ("captured_bytes", pa.int64()),
        ("original_bytes", pa.int64()),
        ("link_type", pa.int32()),
        *headers.NUMBER_FIELDS.items(),
        *((name, pa.binary()) for name in headers.BINARY_FIELDS),
    ]
)
# With what a text decoder prints from DNS and SNMP messages in place of their payloads.
PRINTED_SCHEMA = PACKET_SCHEMA.remove(PACKET_SCHEMA.get_field_index("payload")).append(pa.field("texts", pa.string()))
STATUS_SCHEMA = pa.schema(
    [
        ("capture", pa.string()),
        ("status", pa.string()),
        ("packet_count", pa.int64()),
        ("captured_total", pa.int64()),
        ("good_bytes", pa.int64()),
        ("link_type", pa.int32()),
        ("snaplen", pa.int64()),
    ]
)

# How damaged or unsupported files are handled: fail the job, leave the
# whole file out (its status row still reports it), or keep the records
# read before the damage.
DECODE_MODES = ("strict", "skip", "permissive")

_MAX_INT = 2**31 - 1


class CaptureDecodeError(ValueError):
    """A capture file that strict decoding cannot accept."""


def _read(path: str, content: pa.Scalar | None) -> files.HeldBytes | files.StoredBytes:
    if content is None:
        return files.StoredBytes(path)
    return files.HeldBytes(content.as_buffer() if content.is_valid else pa.py_buffer(b""))


def summarise(source: files.HeldBytes | files.StoredBytes, formats: tuple[str, ...]) -> Summary:
    """A file's status and sizes, from record lengths alone."""
    summary, packets = open_capture(source, formats)
    for _ in packets:
        pass
    return summary


def _packet_batch(path: str, packets: Packets, before: int, previous_us: int, ports: tuple[int, ...]) -> pa.RecordBatch:
    """One row per packet; ``before`` packets come earlier in the file, the last of them at ``previous_us``."""
    rows = len(packets.starts)
    frames = headers.Frames(packets.data, packets.starts, packets.sizes)
    earlier = np.concatenate(([previous_us], packets.time_us[:-1]))
    columns = {
        "capture": pa.repeat(pa.scalar(path, pa.string()), rows),
        "packet_no": np.arange(before + 1, before + rows + 1),
        "interface_id": packets.interface,
        "ts_us": pa.array(packets.time_us, mask=packets.time_us == NO_TIME),
        "prev_ts_us": pa.array(earlier, mask=earlier == NO_TIME),
        "captured_bytes": packets.captured,
        "original_bytes": packets.original,
        "link_type": packets.link.astype(np.int32),
        **headers.header_columns(frames, packets.link, ports),
    }
    return pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in PACKET_SCHEMA.names], schema=PACKET_SCHEMA)


def read_capture(path: str, content: pa.Scalar | None, mode: str, formats: tuple[str, ...], ports: tuple[int, ...] = ()) -> Iterator[pa.RecordBatch]:
    """The packets of one capture; ``mode`` is one of :data:`DECODE_MODES`."""
    with _read(path, content) as source:
        if mode == "skip" and summarise(source, formats).status != capture_records.OK:
            return
        summary, found = open_capture(source, formats)
        before, previous_us = 0, NO_TIME
        for packets in found:
            yield _packet_batch(path, packets, before, previous_us, ports)
            before, previous_us = before + len(packets.starts), int(packets.time_us[-1])
        if mode == "strict" and summary.status != capture_records.OK:
            raise CaptureDecodeError(f"capture {path!r} is {summary.status}")


def _printed(packets: pa.RecordBatch) -> pa.RecordBatch:
    texts = payload_texts(*(packets.column(name) for name in ("payload", "src_port", "dst_port")))
    return packets.drop_columns(["payload"]).append_column(PRINTED_SCHEMA.field("texts"), texts)


def _files(captures: DataFrame) -> DataFrame:
    content = [F.col("content")] if "content" in captures.columns else []
    return captures.select(F.col("path").cast("string"), *content)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Scalar | None]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.column(0)[row].as_py(), batch.column(1)[row] if batch.num_columns > 1 else None


def _check_mode(mode: str) -> None:
    if mode not in DECODE_MODES:
        raise ValueError(f"unknown mode {mode!r}")


def decode(captures: DataFrame, mode: str = "permissive", formats: tuple[str, ...] = (PCAP,), payload_ports: tuple[int, ...] = ()) -> DataFrame:
    """One row per packet of every capture, in the layout of :data:`PACKET_SCHEMA`.

    ``prev_ts_us`` is the time of the packet just before in file order.
    ``payload`` is kept for UDP packets from or to ``payload_ports`` only.
    In ``strict`` mode any file that is not a complete supported capture
    fails the job.
    """
    _check_mode(mode)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _rows(batches):
            yield from read_capture(path, content, mode, formats, payload_ports)

    return _files(captures).mapInArrow(run, from_arrow_schema(PACKET_SCHEMA))


def read_packets(captures: DataFrame, mode: str = "strict", formats: tuple[str, ...] = (PCAP,), payload_ports: tuple[int, ...] = ()) -> DataFrame:
    """The packet table: :func:`decode` with times, addresses as text and lengths as ints."""
    return pk.with_text_fields(decode(captures, mode, formats, payload_ports))


def read_printed_packets(captures: DataFrame, mode: str = "strict", formats: tuple[str, ...] = (PCAP,)) -> DataFrame:
    """The packet table with ``texts``, the lines that a text decoder prints from DNS and SNMP messages, instead of ``payload``.

    The task that decodes a capture reads the messages too, so that it needs
    a single Python worker and no payload leaves it.
    """
    _check_mode(mode)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _rows(batches):
            yield from map(_printed, read_capture(path, content, mode, formats, (DNS_PORT, *SNMP_PORTS)))

    return pk.with_text_fields(_files(captures).mapInArrow(run, from_arrow_schema(PRINTED_SCHEMA)))


DATAGRAM_SCHEMA = pa.schema(
    [
        ("capture", pa.string()),
        ("packet_no", pa.int64()),
        ("ts_us", pa.int64()),
        ("src_ip_value", pa.int64()),
        ("dst_ip_value", pa.int64()),
        ("original_bytes", pa.int64()),
        ("datagram", pa.binary()),
    ]
)

# An address is looked up by its last three bytes.
ADDRESS_SLOTS = 1 << 24


def address_slots(addresses: DataFrame, column: str) -> np.ndarray:
    """Which endings of three bytes the addresses in ``column`` have, as :data:`ADDRESS_SLOTS` bits.

    Spark gathers the bits, so 2 MB reach the driver at most, however many addresses there are.
    """
    slot = F.pmod(F.col(column), F.lit(ADDRESS_SLOTS)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    slots = np.zeros(ADDRESS_SLOTS // 8, np.uint8)
    for part, found in addresses.groupBy(F.bitmap_bucket_number(slot)).agg(bits).collect():
        slots[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return slots


def _datagram_batch(path: str, packets: Packets, before: int, slots: np.ndarray) -> pa.RecordBatch:
    frames = headers.Frames(packets.data, packets.starts, packets.sizes)
    ether, typed, start = headers.network_layer(frames, packets.link)
    wanted = typed & (ether == headers.IPV4) & frames.has(start + 20) & (packets.time_us != NO_TIME)
    source, target = frames.number(start + 12, 4, wanted), frames.number(start + 16, 4, wanted)
    known = [slots[end % ADDRESS_SLOTS >> 3] >> (end & 7) & 1 == 1 for end in (source, target)]
    rows = np.flatnonzero(wanted & (known[0] | known[1]))
    start = start[rows]
    datagrams = headers.cut(packets.data, packets.starts[rows] + start, packets.sizes[rows] - start, np.ones(len(rows), bool))
    numbers = [rows + before + 1, packets.time_us[rows], source[rows], target[rows], np.maximum(packets.original[rows] - start, 0)]
    columns = [pa.repeat(pa.scalar(path, pa.string()), len(rows)), *map(pa.array, numbers), datagrams]
    return pa.RecordBatch.from_arrays(columns, schema=DATAGRAM_SCHEMA)


def read_datagrams(captures: DataFrame, slots: np.ndarray, formats: tuple[str, ...] = ALL_FORMATS) -> DataFrame:
    """IPv4 packets with a time whose source or target may be among the addresses of ``slots``.

    ``datagram`` holds the packet from its IPv4 header to its captured end.
    Addresses that end alike share a slot (:func:`address_slots`), so a join
    with the addresses must follow; all other packets stay in the task that
    reads them. Damaged files give the packets before the damage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _rows(batches):
            with _read(path, content) as source:
                before = 0
                for packets in open_capture(source, formats)[1]:
                    yield _datagram_batch(path, packets, before, slots)
                    before += len(packets.starts)

    return _files(captures).mapInArrow(run, from_arrow_schema(DATAGRAM_SCHEMA))


def file_headers(captures: DataFrame, formats: tuple[str, ...] = (PCAP,)) -> DataFrame:
    """One row per file in the layout of :data:`STATUS_SCHEMA`, from record lengths alone.

    Much cheaper than decoding, so a job that needs packets and statuses
    takes each from its own pass. ``captured_total`` adds up the captured
    lengths, and ``good_bytes`` is where the last whole record ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _rows(batches):
            with _read(path, content) as source:
                found = summarise(source, formats)
            link = None if found.link_type is None else min(found.link_type, _MAX_INT)
            row = [path, found.status, found.packets, found.captured_bytes, found.good_bytes, link, found.snaplen]
            yield pa.RecordBatch.from_pylist([dict(zip(STATUS_SCHEMA.names, row))], schema=STATUS_SCHEMA)

    return _files(captures).mapInArrow(run, from_arrow_schema(STATUS_SCHEMA))


def capture_status(captures: DataFrame) -> DataFrame:
    """``(capture, status, packet_count)`` per file; the count is that of whole records."""
    return file_headers(captures).select("capture", "status", "packet_count")


def capture_extents(captures: DataFrame) -> DataFrame:
    """``(capture, status, packet_count, captured_bytes, good_bytes)``: how much of each file is sound."""
    total = F.col("captured_total").alias("captured_bytes")
    return file_headers(captures).select("capture", "status", "packet_count", total, "good_bytes")


def list_captures(listing: DataFrame, mode: str = "permissive") -> DataFrame:
    """``(capture)``: one row per listed file path, content never read.

    In ``strict`` mode an empty listing fails the job.
    """
    listing = listing.select(F.col("path").cast("string").alias("capture"))
    if mode == "strict" and listing.isEmpty():
        raise CaptureDecodeError("no capture files listed")
    return listing


def list_capture_files(spark: SparkSession, glob: str, mode: str = "permissive") -> DataFrame:
    """``(path, modification_time, length)`` of the files matching ``glob`` on any Hadoop file system.

    Only metadata is read here. Spark deals files out to tasks by their
    size, each large one to a task of its own, and the functions above then
    read them there. A glob matching nothing gives an empty table in
    permissive mode and fails in strict mode.
    """
    try:
        found = spark.read.format("binaryFile").load(glob)
    except Exception as error:
        if mode == "strict" or "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], _LISTING)
    listing = found.select("path", F.col("modificationTime").alias("modification_time"), "length")
    return listing.unionByName(_empty_files(spark, glob, found.count()))


_LISTING = "path string, modification_time timestamp, length bigint"


def _empty_files(spark: SparkSession, glob: str, others: int) -> DataFrame:
    """The matching files without any bytes, which Spark's own listing leaves out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    matches = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    empty = [f for f in matches if f.isFile() and f.getLen() == 0] if len(matches) > others else []
    rows = [(f.getPath().toString(), f.getModificationTime() // 1000) for f in empty]
    times = F.timestamp_seconds("seconds").alias("modification_time")
    return spark.createDataFrame(rows, "path string, seconds bigint").select("path", times, F.lit(0).cast("bigint").alias("length"))
