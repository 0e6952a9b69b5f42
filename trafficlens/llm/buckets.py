"""Comparing the rows of hash buckets in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved


def comparison_tasks(rows: DataFrame, item: str, max_rows: int, counted: DataFrame | None = None) -> DataFrame:
    """Deals rows with a ``bucket`` out to comparison groups, sorted by ``task``.

    A bucket of up to ``max_rows`` rows is one group. A larger one is split
    into blocks by a hash of ``item``, and every pair of blocks becomes a
    group of its own, so that each pair of its rows still meets and no group
    holds more than about two blocks. Column ``side`` is 0 in a group that
    holds one block, and 1 or 2 for the two blocks of a pair, whose own rows
    meet elsewhere. ``counted`` may hold the same buckets in narrower rows.
    """
    sizes = (counted if counted is not None else rows).groupBy("bucket").agg(F.count(F.lit(1)).alias("_rows"))
    large = saved(
        sizes.where(F.col("_rows") > max_rows).select("bucket", F.ceil(F.col("_rows") / max_rows).cast("int").alias("_blocks")),
        "large_buckets",
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(large, "bucket", "left")
        .withColumn("_own", F.pmod(F.xxhash64(item), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("task", F.xxhash64("bucket", F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2))
        .drop("bucket", "_blocks", "_own", "_other")
        .repartition("task")
        .sortWithinPartitions("task")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "task") -> Iterator[pa.Table]:
    """Re-cuts batches sorted by ``key`` so that no group is spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
