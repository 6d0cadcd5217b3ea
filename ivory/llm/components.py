"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.llm.tables import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (``a``, ``b``).

    Each pass merges every node into its smallest neighbour's neighbour and
    keeps only the edges between what remains, so edges get fewer fast and
    well-connected nodes vanish first. Loops and repeated edges do no harm.
    All tables here grow with the graph, so joins shuffle both sides: no table
    passes whole through the driver.
    """
    edges = materialise(edges.select("a", "b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a != b")
    while edges.take(1):
        both = edges.union(edges.select("b", "a"))
        parent = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "parents")
        upper = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        merged = materialise(parent.join(upper.hint("merge"), "up").select(F.col("a").alias("component"), "top"), "merged")
        labels = materialise(labels.join(merged.hint("merge"), "component", "left")
                             .select("node", F.coalesce("top", "component").alias("component")), "labels")
        ends = merged.withColumnRenamed("component", "a").withColumnRenamed("top", "x")
        others = merged.withColumnRenamed("component", "b").withColumnRenamed("top", "y")
        edges = materialise(edges.join(ends.hint("merge"), "a").join(others.hint("merge"), "b").where("x != y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return labels
