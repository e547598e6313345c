"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialise


def _settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, or kept by Spark where the session names none."""
    stored = materialise(df, name)
    return df.persist() if stored is df else stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of the edges (a, b) with the smallest node that it reaches: (node, root).

    Each step hands nodes the smallest label around them and then lets labels follow their own labels,
    so paths shorten by half or better. Every step is written to the shared folder. Nodes without an
    edge are not returned.
    """
    # Both directions must come from one run: a job that returns links in part may pick others when run again.
    edges = _settled(edges.select("a", "b"), "links")
    both = _settled(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = _settled(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("root").alias("far"))
        step = _settled(
            lower.join(jump, "low", "left").select("node", "root", F.least("low", "far").alias("next")), "labels"
        )
        labels = step.select("node", F.col("next").alias("root"))
        if step.where("next <> root").isEmpty():
            return labels
