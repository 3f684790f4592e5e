"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``: long) with the smallest node it reaches.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so that paths halve.  Partial aggregation keeps a node
    with very many edges from weighing on one task; each round is written to the
    shared folder.  Returns ``node``, ``component``.
    """
    both = workspace.save(edges.where("a != b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct())
    labels = workspace.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                 F.least("component", "near").alias("target"))
        jump = labels.select(F.col("node").alias("target"), F.col("component").alias("beyond"))
        after = workspace.save(lower.join(jump, "target", "left").select(
            "node", F.least("target", "beyond").alias("component"), "before"))
        changed = after.where("component != before").limit(1).count()
        workspace.drop(labels)
        labels = after
        if not changed:
            workspace.drop(both)
            return labels.select("node", "component")


def joined_regions(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``: long) with one node that it reaches, the same for all that reach each other.

    For graphs that are wide across, such as neighbours on a map, where a smallest
    label would need very many rounds to get everywhere.  Every round each node joins
    the neighbour that comes first in a random order, or stays if it is first itself.
    Nodes that joined the same one become one node, so the graph soon shrinks to nothing.
    Returns ``node``, ``component``.
    """
    both = workspace.save(edges.where("a != b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct())
    labels, turn = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), 0
    while not both.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))
        joins = workspace.save(both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("component"), F.least(place("a"), "first")["node"].alias("joined")))
        labels = workspace.save(labels.join(joins, "component", "left").select("node", F.coalesce("joined", "component").alias("component")))
        for side in ("a", "b"):
            both = both.join(joins.withColumnRenamed("component", side), side).drop(side).withColumnRenamed("joined", side)
        both, turn = workspace.save(both.where("a != b").distinct()), turn + 1
    return labels
