"""Global row positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import new_work_folder


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based place of each row in the total order ``order``.

    The rows are range-partitioned by ``order`` and numbered within each
    part. They are stored in that state below ``spark.checkpoint.dir``, as a
    second run could cut the ranges elsewhere. A table of one row per part
    supplies the offsets, so no task holds more than its own range. ``order`` should be a total order
    (unique keys) for the positions to be deterministic.
    """
    sorted_rows = df.repartitionByRange(*order)
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.row_number().over(local)
    )
    folder = new_work_folder(df.sparkSession, "positions")
    numbered.write.parquet(folder)
    numbered = df.sparkSession.read.schema(numbered.schema).parquet(folder)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this window and the broadcast stay small.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
