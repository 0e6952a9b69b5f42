"""Reading the stored input tables of a data folder.

A data folder holds one Parquet table per input: ``pageview_lines``
(raw dump lines with their file's base name), ``capture_files`` (whole
capture files) and ``capture_dumps`` (decoded capture text, one row per
line). Reads are lazy, so Catalyst pushes column pruning and filters down
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGEVIEW_LINES = "pageview_lines"
CAPTURE_FILES = "capture_files"
CAPTURE_DUMPS = "capture_dumps"
TRACE_FILES = "trace_files"
TRACE_DUMPS = "trace_dumps"
DOCUMENTS = "documents"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def pageview_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name string, line string)``, one row per dump line."""
    return read_table(spark, folder, PAGEVIEW_LINES).select("file_name", "line")


def capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, modification_time, length, content)``, one row per capture file."""
    return read_table(spark, folder, CAPTURE_FILES).select("path", "modification_time", "length", "content")


def capture_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """``(capture, line_no, text)``, one row per decoded line, repeats possible."""
    return read_table(spark, folder, CAPTURE_DUMPS).select("capture", "line_no", "text")


def trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of captures of whole conversations, classic or pcapng."""
    return read_table(spark, folder, TRACE_FILES).select("path", "content")


def trace_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """``(capture, line_no, text)``: decoded text of the captures in ``trace_files``."""
    return read_table(spark, folder, TRACE_DUMPS).select("capture", "line_no", "text")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text)`` of the free-text document table."""
    return read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
