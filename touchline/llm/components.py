"""Connected components of a large graph by repeated random contraction.

Each pass gives every node a fresh random rank and merges it into the lowest
ranked node among itself and its neighbours, then rewrites the links between
the merged nodes. The expected number of nodes falls by a constant factor per
pass whatever the graph's shape, so a long chain needs as few passes as a
dense cluster, and no task ever holds the neighbours of one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """Label every node that has a link to another node.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats and links of
    a node to itself do not matter, rows with a NULL end are ignored. Returns
    ``node`` and ``root``: two nodes share a root exactly if links connect them.
    No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").where("a <> b").checkpoint()
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        merged = _merge_targets(edges, len(merges)).checkpoint()
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("target").alias("ta"))
        right = merged.select(F.col("node").alias("b"), F.col("target").alias("tb"))
        edges = (
            edges.join(left, "a")
            .join(right, "b")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = merges[0].withColumnRenamed("target", "root")
    for merged in merges[1:]:
        onward = merged.select(F.col("node").alias("root"), "target")
        labels = labels.join(onward, "root", "left").select(
            "node", F.coalesce("target", "root").alias("root")
        )
    return labels


def _merge_targets(edges: DataFrame, turn: int) -> DataFrame:
    """Per node, the lowest ranked of itself and its neighbours."""

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))

    both = edges.union(edges.select("b", "a"))
    return (
        both.groupBy("a")
        .agg(F.min(ranked("b")).alias("best"))
        .select(F.col("a").alias("node"), F.least("best", ranked("a"))["node"].alias("target"))
    )
