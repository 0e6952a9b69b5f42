"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors at length one are projected onto random directions, and each projection
is cut into steps of equal width. Vectors that agree in all projections of a
table share a bucket of it. At cosine 0.98 (distance 0.2), two vectors agree in
one projection with probability 0.84, in all 8 of a table with 0.25 and in at
least one of 16 tables with 0.99; closer pairs are missed far less often. Pairs
that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.buckets import comparison_tasks, group_bounds, whole_groups
from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import saved
from trafficlens.llm.vectors import directions, matrix, usable

TABLES = 16
PROJECTIONS = 8
STEP = 1.0
MAX_BUCKET_ROWS = 512
# Groups up to this size are compared all at once, by shifting the whole batch.
SMALL_GROUP = 16


def bucket_keys(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """One key per vector and table; vectors have length one."""
    random = np.random.default_rng(seed)
    starts = random.uniform(0, STEP, TABLES * PROJECTIONS)
    factors = random.integers(-(2**63), 2**63, (TABLES, PROJECTIONS)) | 1
    # Filled row by row, so that further components don't change the first.
    lines = random.normal(size=(vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ lines + starts) / STEP).astype(np.int64)
    return (steps.reshape(-1, TABLES, PROJECTIONS) * factors).sum(axis=2)


def close_pairs(groups: np.ndarray, sides: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs in the same group with a cosine of ``least`` or more; rows are sorted by group."""
    bounds = group_bounds(groups)
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    heads, tails = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(int(sizes.max(initial=1)), SMALL_GROUP)):
        head = np.flatnonzero((groups[step:] == groups[:-step]) & small[step:])
        near = np.einsum("ij,ij->i", vectors[head], vectors[head + step]) >= least
        heads.append(head[near])
        tails.append(head[near] + step)
    for group in np.flatnonzero(sizes > SMALL_GROUP):
        inside = vectors[bounds[group] : bounds[group + 1]]
        head, tail = np.nonzero(np.triu(inside @ inside.T >= least, 1))
        heads.append(head + bounds[group])
        tails.append(tail + bounds[group])
    head, tail = np.concatenate(heads), np.concatenate(tails)
    compared = (sides[head] == 0) | (sides[head] != sides[tail])
    return head[compared], tail[compared]


def lowest_reachable(size: int, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the lowest one that the pairs connect it with."""
    lowest = np.arange(size)
    while True:
        low = np.minimum(lowest[head], lowest[tail])
        following = lowest.copy()
        np.minimum.at(following, head, low)
        np.minimum.at(following, tail, low)
        following = following[following]
        if (following == lowest).all():
            return lowest
        lowest = following


def link_totals(vectors: DataFrame, least: float) -> DataFrame:
    """``(a, b, n)``: node ``a`` is connected with ``b`` and directly linked with ``n`` more vectors.

    ``vectors`` has distinct rows ``(node, label, embedding, copies)``. A node
    may have several rows, whose ``n`` add up: every linked pair is counted in
    the first table in which it shares a bucket, and never leaves its task.
    """

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = bucket_keys(directions(matrix(batch.column("embedding"))))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            unit = directions(matrix(rows["embedding"]))
            keys = matrix_of_keys(rows["keys"])
            table, nodes, copies = (rows[name].to_numpy() for name in ("table", "node", "copies"))
            head, tail = close_pairs(rows["task"].to_numpy(), rows["side"].to_numpy(), unit, least)
            met_before = np.zeros(len(head), bool)
            for earlier in range(TABLES - 1):
                met_before |= (keys[head, earlier] == keys[tail, earlier]) & (earlier < table[head])
            head, tail = head[~met_before], tail[~met_before]
            n = np.bincount(head, copies[tail], len(nodes)) + np.bincount(tail, copies[head], len(nodes))
            linked = np.flatnonzero(n)
            lowest = lowest_reachable(len(nodes), head, tail)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[lowest[linked]]), pa.array(n[linked].astype(np.int64))], ["a", "b", "n"]
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    keyed = saved(
        vectors.mapInArrow(add_keys, f"node bigint, label string, embedding {kind}, copies bigint, keys array<bigint>"), "vector_keys"
    )
    bucket = F.xxhash64("label", F.size("embedding"), "table", "key").alias("bucket")
    counted = keyed.select("label", "embedding", F.posexplode("keys").alias("table", "key")).select(bucket)
    rows = keyed.select("*", F.posexplode("keys").alias("table", "key")).select(bucket, "table", "node", "copies", "embedding", "keys")
    tasks = comparison_tasks(rows, "node", MAX_BUCKET_ROWS, counted)
    return tasks.select("task", "side", "table", "node", "copies", "embedding", "keys").mapInArrow(compare, "a bigint, b bigint, n bigint")


def matrix_of_keys(keys: pa.ChunkedArray) -> np.ndarray:
    return keys.combine_chunks().flatten().to_numpy().reshape(-1, TABLES)


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``vectors`` has the columns ``vec_id, embedding, label``; others are
    ignored. Rows with equal labels are linked if their cosine reaches
    ``least_cosine``; ``n_links`` counts a row's direct links,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` tells whether it is the row's own.

    Rows with a null label link with nothing, and so do vectors that are
    null, empty, zero or hold null or non-finite components. Vectors of
    different lengths are never linked. Rows that share a ``vec_id`` are
    separate rows. Rows without one are linked, too, but are not kept. An
    empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    linkable = F.col("label").isNotNull() & usable(F.col("embedding"))
    # Copies are one node, however many there are; once stored, its number is fixed.
    same = rows.where(linkable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(same.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    links = saved(link_totals(distinct.select("node", "label", "embedding", "copies"), least_cosine), "vector_links")

    totals = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    placed = saved(
        distinct.select("node", "first_id", "copies")
        .join(totals, "node", "left")
        .join(connected_components(links.select("a", "b")), "node", "left")
        .select("node", "first_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")),
        "vector_components",
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = distinct.select("node", "label", "embedding").join(placed.join(smallest, "component").select("node", "n_links", "component_id"), "node")
    alone = rows.where(~linkable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where(linkable).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
