"""Intermediate tables on the storage that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trafficlens.session import new_work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    a costly step runs once however often its result is used. Unlike a
    checkpoint, the files give the planner their real size, so a join only
    broadcasts the table if it is small.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
