"""Connected components of a link table, by star contraction.

Each round first links every node's larger neighbours to its smallest one, then
does the same among smaller neighbours. Links turn into stars around each
component's smallest node in a number of rounds that grows with the logarithm of
the longest chain. Nothing but two sums per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one orderable type. Returns (node, root) for every
    linked node but the roots, each component's smallest node being its root."""
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges
        before = mark
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours of every node to the smallest of them and itself."""
    if larger:
        near = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        near = edges
    least = near.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = near.join(least, "node")
    if larger:
        moved = joined.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root")))
    return moved.where("node != root").distinct()
