"""Writing packets to classic capture files, one file per address."""

from __future__ import annotations

import struct
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trafficlens.functions.headers import LINK_RAW
from trafficlens.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(files)

# Microseconds, little-endian, version 2.4.
FILE_HEADER = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 1 << 18, LINK_RAW)
MAX_FIELD = 2**32 - 1

WRITTEN_SCHEMA = pa.schema(
    [
        ("ip", pa.string()),
        ("capture", pa.string()),
        ("packets", pa.int64()),
        ("bytes", pa.int64()),
        ("first_us", pa.int64()),
        ("last_us", pa.int64()),
    ]
)


class CaptureFile:
    """A capture file that appears under its name once it is complete.

    Each attempt writes to a name of its own, so a task that is run again,
    or twice at once, never leaves half a file.
    """

    def __init__(self, folder: str, name: str):
        self.store, place = files.locate(folder)
        self.store.create_dir(place)
        self.final, self.partial = f"{place}/{name}.pcap", f"{place}/_{name}.{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.partial)
        self.stream.write(FILE_HEADER)

    def add(self, rows: pa.RecordBatch) -> None:
        time, original = rows["ts_us"].to_numpy(), rows["original_bytes"].to_numpy()
        datagrams = rows["datagram"].to_pylist()
        fields = np.stack([time // 1_000_000, time % 1_000_000, [len(d) for d in datagrams], original], axis=1)
        heads = np.clip(fields, 0, MAX_FIELD).astype("<u4")
        self.stream.write(b"".join(part for head, datagram in zip(heads, datagrams) for part in (head.tobytes(), datagram)))

    def close(self) -> None:
        self.stream.close()
        self.store.move(self.partial, self.final)


def _summary(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row per address and capture of a batch."""
    sizes = pc.binary_length(rows["datagram"]).cast(pa.int64())
    table = pa.table({"ip": rows["ip"], "capture": rows["capture"], "bytes": sizes, "ts_us": rows["ts_us"]})
    found = table.group_by(["ip", "capture"]).aggregate([("ts_us", "count"), ("bytes", "sum"), ("ts_us", "min"), ("ts_us", "max")])
    columns = [found[name].combine_chunks() for name in ("ip", "capture", "ts_us_count", "bytes_sum", "ts_us_min", "ts_us_max")]
    return pa.RecordBatch.from_arrays(columns, schema=WRITTEN_SCHEMA)


def write_capture_files(datagrams: DataFrame, folder: str) -> DataFrame:
    """Writes the packets of each ``ip`` to ``{folder}/{ip}.pcap``, by time, capture and number.

    ``datagrams`` has the columns of :data:`trafficlens.sources.pcap.DATAGRAM_SCHEMA`
    and ``ip``. Files are written as the result is computed: one or more rows
    per address and capture, to be added up. A file is written by one task,
    which holds a batch of packets at a time. Times after the year 2105 don't
    fit the format and become its last second.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch["ip"])
            start = 0
            for ip, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if ip != current:
                    if file:
                        file.close()
                    current, file = ip, CaptureFile(folder, ip)
                file.add(batch.slice(start, end - start))
                start = end
            yield _summary(batch)
        if file:
            file.close()

    by_address = datagrams.select("ip", "capture", "packet_no", "ts_us", "original_bytes", "datagram").repartition("ip")
    return by_address.sortWithinPartitions("ip", "ts_us", "capture", "packet_no").mapInArrow(run, from_arrow_schema(WRITTEN_SCHEMA))
