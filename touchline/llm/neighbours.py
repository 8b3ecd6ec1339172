"""Approximate nearest neighbours by inner product over learned partitions.

A sample's neighbour graph is cut into equally large partitions with few
neighbours in different ones. A small classifier then learns, from a vector
alone, in which partitions its neighbours lie. It places every vector of the
table in its most probable partition, and sends each query to its most probable
partitions, whose vectors are all ranked exactly. How many partitions a query
visits is set on a part of the sample that the classifier has not seen, so that the
wanted share of neighbours is found: few on clustered vectors, most of them on
vectors without structure. A query whose partitions hold too few vectors visits more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir

GRAPH_DEGREE = 10
TILE_VECTORS = 4096
TILE_QUERIES = 1024
_ROWS_AT_ONCE = 1000


@dataclass
class Router:
    """A network with one hidden layer from a vector to partition probabilities."""

    layers: list[np.ndarray]
    probes: int = 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(vectors @ self.layers[0] + self.layers[1], 0) @ self.layers[2] + self.layers[3])

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Each vector's ``count`` most probable partitions, the best first."""
        return np.argsort(-self.probabilities(vectors), axis=1, kind="stable")[:, :count]

    def visits(self, vectors: np.ndarray, sizes: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Each vector's partitions to search: ``probes``, or more until they hold ``wanted`` vectors."""
        order = self.nearest(vectors, len(sizes))
        short = (sizes[order].cumsum(axis=1) < wanted).sum(axis=1)
        return [parts[: max(self.probes, n + 1)] for parts, n in zip(order, short)]


def _softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Per vector the rows of the ``degree`` others with the largest inner product."""
    degree = min(degree, len(vectors) - 1)
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), _ROWS_AT_ONCE):
        near = vectors[start : start + _ROWS_AT_ONCE] @ vectors.T
        rows = np.arange(len(near))
        near[rows, start + rows] = -np.inf
        graph[start : start + len(near)] = np.argpartition(-near, degree - 1, axis=1)[:, :degree] if degree else 0
    return graph


def balanced_partitions(graph: np.ndarray, parts: int, seed: int = 5, rounds: int = 30) -> np.ndarray:
    """Assign nodes to equally large parts, moving them towards their neighbours.

    In each round the nodes that gain most move first, as far as the part they
    want has room; some wait for the next round so that neighbours do not swap.
    """
    random = np.random.default_rng(seed)
    count = len(graph)
    room = int(np.ceil(1.05 * count / parts))
    part = random.permutation(np.arange(count) % parts)
    one, other = np.repeat(np.arange(count), graph.shape[1]), graph.ravel()
    node, neighbour = np.r_[one, other], np.r_[other, one]
    rows = np.arange(count)
    for _ in range(rounds):
        votes = np.bincount(node * parts + part[neighbour], minlength=count * parts).reshape(count, parts)
        best = votes.argmax(axis=1)
        gain = votes[rows, best] - votes[rows, part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for v in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            if sizes[best[v]] < room and random.random() < 0.7:
                sizes[part[v]] -= 1
                sizes[best[v]] += 1
                part[v] = best[v]
                moved += 1
        if moved <= count // 500:
            break
    return part


def fit_router(
    vectors: np.ndarray, parts: int, target_recall: float, count: int, hidden: int = 128, passes: int = 15, seed: int = 5
) -> Router:
    """Partition the sample's neighbour graph and learn to route to its parts.

    A quarter of the sample is held out to set how many parts a search for ``count``
    neighbours visits.
    """
    vectors = vectors.astype(np.float32)
    random = np.random.default_rng(seed)
    mixed = random.permutation(len(vectors))
    unseen, vectors = vectors[mixed[: len(vectors) // 4]], vectors[mixed[len(vectors) // 4 :]]
    graph = neighbour_graph(vectors, GRAPH_DEGREE)
    part = balanced_partitions(graph, parts)
    wanted = np.zeros((len(vectors), parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1 / max(1, graph.shape[1]))
    width = vectors.shape[1]
    layers = [
        random.normal(0, width**-0.5, (width, hidden)),
        np.zeros(hidden),
        random.normal(0, 0.05, (hidden, parts)),
        np.zeros(parts),
    ]
    router = Router([layer.astype(np.float32) for layer in layers])
    _descend(router, vectors, wanted, passes, random)
    router.probes = _probes(router, unseen, parts, target_recall, count)
    return router


def _probes(router: Router, unseen: np.ndarray, parts: int, target_recall: float, count: int) -> int:
    """How many parts hold the wanted share of the neighbours among unseen vectors."""
    if len(unseen) <= count:
        return parts
    graph = neighbour_graph(unseen, count)
    order = router.nearest(unseen, parts)
    ranks = np.argsort(order, axis=1)
    visited = np.bincount(np.take_along_axis(ranks, order[:, 0][graph], axis=1).ravel(), minlength=parts).cumsum()
    return int(np.searchsorted(visited, target_recall * graph.size)) + 1


def _descend(router: Router, vectors: np.ndarray, wanted: np.ndarray, passes: int, random: np.random.Generator) -> None:
    """Train with Adam on the cross-entropy of partition probabilities."""
    layers = router.layers
    mean, square = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    step = 0
    for _ in range(passes):
        order = random.permutation(len(vectors))
        for start in range(0, len(order), 256):
            rows = order[start : start + 256]
            x = vectors[rows]
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            error = (_softmax(inner @ layers[2] + layers[3]) - wanted[rows]) / len(rows)
            back = (error @ layers[2].T) * (inner > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope**2 - square[i])
                layers[i] -= 3e-3 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    parts: int = 32,
    sample_rows: int = 12_000,
    target_recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product in double precision; rank 1 is the largest, and
    ties go to the smaller id. Every row but the query itself is a candidate. The
    router is fitted on at most ``sample_rows`` vectors, picked by hash; all rows are
    indexed. NULL ids, NULL, empty and zero vectors, vectors with a NULL or
    non-finite component, and vectors of another length than most take no part.
    Copies of a vector are searched once. An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = _usable(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"), is_query.alias("asks")))
    in_copies = Window.partitionBy("v").orderBy("vec_id")
    # A query needs at most its count of ids from any one vector, besides its own.
    distinct = (
        rows.select("v", "vec_id")
        .withColumn("n", F.row_number().over(in_copies))
        .where(F.col("n") <= count + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("key", F.col("ids")[0])
        .checkpoint()
    )
    sample = distinct.select("v", "key").orderBy(F.xxhash64("key"), "key").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return rows.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score").limit(0)
    known = np.stack([np.asarray(v.values) for v in sample["v"]])
    router = fit_router(known, min(parts, len(known)), target_recall, count)
    asking = rows.where("asks").select("v", F.col("vec_id").alias("query_id"))
    questions = distinct.join(asking.select("v").distinct(), "v", "left_semi")
    found = _ranked_in_tiles(distinct, questions, router, count + 1)
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "key")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= count + 1)
    per_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(distinct.select("key", "ids"), "key")
        .join(asking.join(distinct.select("v", F.col("key").alias("query_key")), "v").drop("v"), "query_key")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(per_query))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("v") == (width["width"] if width else 0))


def _ranked_in_tiles(distinct: DataFrame, questions: DataFrame, router: Router, count: int) -> DataFrame:
    """Each question's best vectors from each tile of the partitions it visits."""
    parts = len(router.layers[3])
    placed = _placed(distinct, lambda vectors: list(router.nearest(vectors, 1)))
    sizes = np.zeros(parts, np.int64)
    for row in placed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    tiles = _tiles(placed, TILE_VECTORS, "v")
    asked = _tiles(_placed(questions, lambda vectors: router.visits(vectors, sizes, count)), TILE_QUERIES, "q")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_keys, queries, keys, members in zip(*batch.columns):
                query_keys, keys = np.asarray(query_keys.values), np.asarray(keys.values)
                queries = np.asarray(queries.values, np.float64).reshape(len(query_keys), -1)
                members = np.asarray(members.values, np.float64).reshape(len(keys), -1)
                order = np.argsort(keys)
                keys, scores = keys[order], queries @ members[order].T
                kept = min(count, len(keys))
                least = np.partition(scores, len(keys) - kept, axis=1)[:, len(keys) - kept]
                row, column = np.nonzero(scores >= least[:, None])
                score = scores[row, column]
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                first = np.searchsorted(row, np.arange(len(query_keys)))
                top = np.arange(len(row)) - first[row] < kept
                found = [query_keys[row[top]], keys[column[top]], score[top]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_key", "key", "score"])

    kind = distinct.schema["key"].dataType.simpleString()
    return (
        asked.join(tiles, "part")
        .select("q_keys", "q_values", "v_keys", "v_values")
        .mapInArrow(rank, f"query_key {kind}, key {kind}, score double")
    )


def _placed(rows: DataFrame, choose: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``key``, ``v`` and ``part``, one row for each partition chosen for a vector."""

    @F.arrow_udf("array<int>")
    def places(vectors: pa.Array) -> pa.Array:
        values = np.asarray(vectors.flatten(), np.float32).reshape(len(vectors), -1)
        return pa.array([parts.astype(np.int32) for parts in choose(values)], pa.list_(pa.int32()))

    return rows.select("key", "v", F.explode(places("v")).alias("part"))


def _tiles(placed: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors packed by partition, about ``size`` to a row."""
    # One row per partition, and their number is a setting.
    tiles = placed.groupBy("part").agg(F.ceil(F.count("*") / size).alias("tiles"))
    packed = (
        placed.join(F.broadcast(tiles), "part")
        .groupBy("part", F.pmod(F.xxhash64("key"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list(F.struct("key", "v")).alias("rows"))
    )
    return packed.select("part", F.col("rows.key").alias(f"{name}_keys"), F.flatten("rows.v").alias(f"{name}_values"))
