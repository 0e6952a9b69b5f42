"""Page-view dump files read straight from storage.

Dump files are plain text, usually bz2- or gzip-compressed; Spark's text
source picks the codec from the file extension and reads a bz2 file in
parallel splits. Lines are split at ``\\n`` only, so a ``\\r`` before it stays
in the line, as the parser expects. The base name of each line's file
comes from the file source's hidden ``_metadata`` column, which
percent-encodes some characters, so it is decoded back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` for every line of the files at ``path`` (a file, folder or glob)."""
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.url_decode(encoded).alias("file_name"), F.col("value").alias("line")
    )
