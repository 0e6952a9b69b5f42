"""Near-duplicate vectors and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trafficlens.llm import embedding_duplicates, nearest_vectors
from trafficlens.llm.components import connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def _vectors(spark):
    random = np.random.default_rng(3)
    centre = random.normal(size=16)
    near = [centre + random.normal(scale=0.02, size=16) for _ in range(40)]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate([*near, *random.normal(size=(60, 16))])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(200 + i, v, 1, None) for i, v in enumerate(odd)]
    rows += [(300 + i, near[0].tolist(), 0, None) for i in range(5)] + [(400, near[0].tolist(), None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MAX_BUCKET_ROWS", 8)  # splits the group of near copies
    table, rows = _vectors(spark)
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicates(table).collect()}
    assert len(found) == len(rows)
    good = [(i, np.array(np.float32(v), float), label) for i, v, label, _ in rows if (i < 200 or i >= 300) and label is not None]
    for i, v, label in good:
        linked = [j for j, w, other in good if j != i and other == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
        assert found[i].n_links == len(linked)
        assert found[i].component_id == min([i, *linked])
        assert found[i].kept == (found[i].component_id == i)
    for i in [*range(200, 206), 400]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert embedding_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_nearest_vectors(spark):
    table, rows = _vectors(spark)
    found = nearest_vectors.nearest(table, F.col("vec_id") % 10 == 0, k=7, coverage=1.0, depth=2).collect()
    good = [(i, np.array(np.float32(v), float)) for i, v, *_ in rows if i < 200 or i >= 300]
    for i, v in good:
        if i % 10 == 0:
            best = sorted((np.sqrt(((v - w) ** 2).sum()), j) for j, w in good if j != i)[:7]
            own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i)
            assert [r[1] for r in own] == [j for _, j in best]
            assert np.allclose([r[2] for r in own], [d for d, _ in best])


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id bigint, embedding array<double>")
    assert nearest_vectors.nearest(table, F.col("vec_id") == 0).count() == 4
    assert nearest_vectors.nearest(table.limit(0), F.lit(True)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {1}
