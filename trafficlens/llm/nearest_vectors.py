"""Approximate nearest neighbours over learned partitions.

Every vector is placed in the part of space that a small network finds most
probable for it. A query is sent to its most probable parts until they are
expected to hold nearly all of its neighbours, and all vectors there are ranked
by their exact distance. See ``neighbour_graph`` for how the parts are learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.buckets import group_bounds, whole_groups
from trafficlens.llm.neighbour_graph import Router, learn_parts
from trafficlens.llm.storage import saved
from trafficlens.llm.vectors import matrix, usable

SAMPLE_ROWS = 8192
DEPTH = 6
COVERAGE = 0.97
# Vectors and queries that are compared in one step.
BLOCK_ROWS = 512


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` distinct vectors, picked by their hash."""
    share = min(1.0, 1.5 * rows / max(vectors.count(), 1))
    number = F.xxhash64("embedding")
    picked = vectors.where(F.pmod(number, F.lit(1 << 30)) < int(share * (1 << 30))).select("embedding").distinct()
    return matrix(picked.orderBy(number).limit(rows).toArrow()["embedding"])


def closest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, distance)`` with the ``k`` nearest vectors of each query, by place.

    ``own`` and ``rows`` number queries and vectors; a query doesn't find itself.
    """
    squares, lengths = (vectors**2).sum(axis=1), (queries**2).sum(axis=1)
    rough = squares - 2 * queries @ vectors.T + lengths[:, None]
    rough[own[:, None] == rows] = np.inf
    last = min(k, len(vectors)) - 1
    # Rounding may misplace rough distances by far less than this.
    room = 1e-12 * (lengths + squares.max())
    limit = np.partition(rough, last, axis=1)[:, last] + room
    query, vector = np.nonzero((rough <= limit[:, None]) & (rough < np.inf))
    distance = np.sqrt(((queries[query] - vectors[vector]) ** 2).sum(axis=1))
    order = np.lexsort((ids[vector], distance, query))
    query, vector, distance = query[order], vector[order], distance[order]
    starts = np.searchsorted(query, query)
    first = np.arange(len(query)) - starts < k
    return query[first], vector[first], distance[first]


def place(vectors: DataFrame, router: Router) -> DataFrame:
    """Adds ``part``, the most probable part of each vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.probabilities(matrix(batch.column("embedding"))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"row bigint, vec_id bigint, is_query boolean, embedding {kind}, part int")


def route(queries: DataFrame, router: Router, sizes: np.ndarray, k: int, coverage: float) -> DataFrame:
    """One row for each query and part to search.

    The parts' probabilities reach ``coverage``, and they hold more than ``k`` vectors if all do.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                likely = router.probabilities(matrix(batch.column("embedding")))
                order = np.argsort(-likely, axis=1, kind="stable")
                covered = np.cumsum(np.take_along_axis(likely, order, axis=1), axis=1)
                held = np.cumsum(sizes[order], axis=1)
                before = np.pad((covered >= coverage) & (held > k), ((0, 0), (1, 0)))[:, :-1]
                query, turn = np.nonzero(~before & (sizes[order] > 0))
                repeated = batch.select(["row", "vec_id", "embedding"]).take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*repeated.columns, pa.array(order[query, turn].astype(np.int32))], [*repeated.schema.names, "part"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(run, f"row bigint, vec_id bigint, embedding {kind}, part int")


def part_sizes(rows: DataFrame, parts: int) -> np.ndarray:
    result = np.zeros(parts, np.int64)
    for part, n in rows.groupBy("part").count().collect():
        result[part] = n
    return result


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, coverage: float = COVERAGE, depth: int = DEPTH, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query, nearest first.

    ``vectors`` has the columns ``vec_id, embedding``; rows for which
    ``is_query`` holds are looked up among all others. ``score`` is the
    Euclidean distance in double precision, and of equally near vectors the
    smaller ``vec_id`` comes first. The partition is learned from at most
    ``sample_rows`` vectors and has ``2 ** depth`` parts; every vector is
    indexed. A higher ``coverage`` searches more parts; 1 searches all.

    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without ``vec_id``. Shorter vectors count as
    filled up with zeros. Rows that share a ``vec_id`` are separate: each
    finds the others and is ranked on its own. With ``k`` or fewer other
    vectors, all are returned. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding"
    ).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    router = learn_parts(sample_vectors(rows, sample_rows), depth)
    parts = 2**depth
    placed = saved(place(rows, router), "placed_vectors")
    sizes = part_sizes(placed, parts)
    routed = saved(route(placed.where("is_query"), router, sizes, k, coverage), "routed_queries")

    # Vectors and queries of a part are cut into blocks, and every two blocks meet in one group.
    vector_blocks = F.lit((-(-sizes // BLOCK_ROWS)).tolist())[F.col("part")].cast("int")
    query_blocks = F.lit((-(-part_sizes(routed, parts) // BLOCK_ROWS)).tolist())[F.col("part")].cast("int")
    own_vectors = F.pmod(F.xxhash64("row"), vector_blocks).cast("int")
    own_queries = F.pmod(F.xxhash64("row"), query_blocks).cast("int")
    columns = ["row", "vec_id", "embedding", "part"]
    searched = placed.where(query_blocks > 0).select(*columns, F.lit(False).alias("asks"), own_vectors.alias("_v"), F.explode(F.sequence(F.lit(0), query_blocks - 1)).alias("_q"))
    asking = routed.select(*columns, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), vector_blocks - 1)).alias("_v"), own_queries.alias("_q"))
    tasks = searched.unionByName(asking).select(F.xxhash64("part", "_v", "_q").alias("task"), "row", "vec_id", "embedding", "asks")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            values = matrix(table["embedding"])
            row, ids, asks = (table[name].to_numpy() for name in ("row", "vec_id", "asks"))
            bounds = group_bounds(table["task"].to_numpy())
            for begin, end in zip(bounds[:-1], bounds[1:]):
                q, v = begin + np.flatnonzero(asks[begin:end]), begin + np.flatnonzero(~asks[begin:end])
                if len(q) and len(v):
                    query, vector, distance = closest(values[q], row[q], values[v], row[v], ids[v], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[q][query]), pa.array(ids[q][query]), pa.array(ids[v][vector]), pa.array(distance)], ["row", "query_id", "vec_id", "score"]
                    )

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(search, "row bigint, query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("row", "query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
