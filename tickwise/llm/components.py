"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import Workspace


def connected(links: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours and then that label's own label, so
    even long chains need few rounds. Rounds end when no label changes. Labels stay in written tables.
    """
    both = ws.write(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
                    .select("col.*").distinct(), f"{name}_links")
    labels = ws.write(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")).withColumnRenamed("a", "node"),
                      f"{name}_0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = ws.write(lower.join(hop, "label").select("node", "old", F.least("label", "next").alias("label")),
                         f"{name}_{step}")
        labels = moved.drop("old")
        if moved.where("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
