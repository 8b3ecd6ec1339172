"""Nearest vectors against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import neighbours

VECTORS = "vec_id long, embedding array<float>"


def test_partitions_are_balanced_and_follow_the_graph():
    rand = np.random.default_rng(0)
    centres = rand.normal(size=(8, 16))
    vectors = (centres[np.arange(800) % 8] + 0.1 * rand.normal(size=(800, 16))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbours.neighbour_graph(vectors, 10)
    part = neighbours.balanced_partitions(graph, 8)
    assert np.bincount(part, minlength=8).max() <= 106
    assert (part[graph] == part[:, None]).mean() > 0.6


def test_recall_scores_and_order(spark):
    rand = np.random.default_rng(1)
    data = rand.normal(size=(900, 12)).astype(np.float32)
    data[300:600] = data[5]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12, [1.0]]
    table = spark.createDataFrame(rows + [(5000 + 20 * i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 12)], VECTORS)
    got = neighbours.nearest_neighbours(table.withColumn("key", F.lit("x")), F.col("vec_id") % 20 == 0, parts=8).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    exact = data.astype(float) @ data.astype(float).T
    hits = 0
    for query, near in found.items():
        assert len(near) == 20 and query not in dict(near)
        assert np.allclose([s for _, s in near], exact[query, [v for v, _ in near]])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        order = [i for i in np.lexsort((np.arange(900), -exact[query])) if i != query][:20]
        hits += len(set(order) & set(dict(near)))
    assert hits / (20 * len(found)) >= 0.9


def test_every_query_gets_its_count_on_clustered_vectors(spark):
    """Tight clusters of 12 vectors, so that one partition rarely holds 20 candidates."""
    rand = np.random.default_rng(2)
    data = np.repeat(rand.normal(size=(40, 16)), 12, axis=0) + 0.01 * rand.normal(size=(480, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], VECTORS)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, target_recall=0.3).groupBy("query_id").count()
    assert {r["count"] for r in got.collect()} == {20}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], VECTORS)
    got = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 1.0), (1, 0.0)]
    assert neighbours.nearest_neighbours(few.where(F.lit(False)), F.lit(True)).count() == 0
