"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import settle


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another, root being its component's smallest node.

    ``edges`` has two columns of one sortable type, in any direction, with repeats and loops allowed; rows
    with a null are ignored. Each round links a node's larger neighbours to its smallest one, then its smaller
    neighbours, until nothing moves. Neither step gathers a node's neighbours in one place.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links, seen = settle(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        down = both.join(lowest, "node").where("root > node and root != low").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = down.groupBy("node").agg(F.min("root").alias("low"))
        moved = down.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = settle(moved.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct())
