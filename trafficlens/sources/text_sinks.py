"""Plain-text outputs: sorted tab-separated totals and address lists.

Both use Spark's text writer, which writes each value as it is, with no
header, quoting or escaping (the CSV writer would quote a value holding a
quote character).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.positions import with_position


def write_totals(totals: DataFrame, path: str) -> None:
    """Writes ``wiki_code<TAB>total_views`` lines ascending by the UTF-8 bytes of the code.

    The sort is a distributed range sort, so part files read in name order
    give the whole output in order. The write fails if ``path`` exists and
    then leaves it untouched.
    """
    lines = totals.orderBy("wiki_code").select(
        F.concat_ws("\t", F.col("wiki_code"), F.col("total_views").cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Reads written totals back as ``(position, wiki_code, total_views)``."""
    return with_position(read_unordered_totals(spark, path), [F.col("wiki_code")]).select("position", "wiki_code", "total_views")


def read_unordered_totals(spark: SparkSession, path: str) -> DataFrame:
    """Reads written totals back as ``(wiki_code, total_views)``, where their order doesn't matter.

    The code is everything before the last tab and lines end with a line
    feed only, so a code holding a tab or a carriage return reads back whole.
    """
    value = F.col("value")
    split_at = F.length(value) - F.locate("\t", F.reverse(value))
    return spark.read.text(path, lineSep="\n").select(
        F.substring(value, F.lit(1), split_at).alias("wiki_code"),
        F.substring(value, split_at + 2, F.lit(1 << 30)).cast("bigint").alias("total_views"),
    )


def write_ip_list(ips: DataFrame, path: str) -> None:
    """Writes one address per line, in any order, replacing whatever ``path`` held."""
    ips.select(F.col("ip").alias("value")).write.mode("overwrite").text(path)


def read_ip_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("ip"))
