"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.session import shared_dir


def saved(frame: DataFrame) -> DataFrame:
    """Cuts the lineage by a copy in the shared folder, which outlives any executor."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them and the node itself.

    ``edges`` hold ``(a, b)`` with ``a > b``. The large star moves the larger neighbours of
    a node, the small star the smaller ones. The minimum per node is an aggregate written
    out before it is joined back, so that Spark can split the rows of a node with very many
    neighbours over several tasks.
    """
    around = edges.select("a", "b")
    if large:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").union(joined.select("a", "least")).toDF("a", "b")
    moved = moved.where("a > b")
    return saved(moved if large else moved.distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either leads to one other node or is led to, but not both."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leads"), F.lit(0).alias("led"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("leads").alias("leads"), F.max("led").alias("led"))
    return ends.where("leads > 1 or (leads > 0 and led > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Large and small stars alternate until every edge leads to the smallest node of its
    component, which takes a number of rounds logarithmic in the size of a component.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(edges):
        edges = _star(_star(edges, large=True), large=False)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
