"""Compute the connected components of a graph from its edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.partitioning import join_lookup
from obsflow.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the smallest hash among itself and its neighbours."""
    endpoints = F.array("a", "b")
    return (
        edges.select(F.explode(endpoints).alias("node"), "a", "b")
        .select("node", F.explode(endpoints).alias("neighbour"))
        .groupBy("node")
        .agg(
            F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed))).alias(
                "component"
            )
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    relabelled = join_lookup(df, mapping, [column]).withColumn(
        column, F.coalesce("_new", column)
    )
    return relabelled.select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``, ignoring self-loops.

    Each iteration contracts every node into a random leader among itself and its neighbours. This
    shrinks any graph, even a long path, by a constant fraction on average (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    leader_history = []
    for seed in count():
        edges = edges.filter(F.col("a") != F.col("b"))
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct(), "edges")
        leaders = _select_leaders(edges, seed)
        if edges.isEmpty():
            break
        leader_history.append(leaders)
        edges = _relabel(_relabel(edges, "a", leaders), "b", leaders)
    labels = leader_history.pop() if leader_history else leaders
    for leaders in reversed(leader_history):
        labels = _relabel(leaders, "component", labels)
    return labels
