"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import checkpoint_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the bigint columns ``a`` and ``b``; order, repeats and links
    of a node to itself do not matter. Returns ``node, component`` for every
    node other than the smallest of its component; without links the result
    is empty.

    Each round hangs the neighbours of a node below the smallest of them, first
    for larger and then for smaller neighbours, until every node points
    straight at the smallest one. The number of rounds grows with the logarithm
    of the longest chain. A node with very many links is only ever aggregated
    (``min``) and joined, never gathered in one place.
    """
    checkpoint_dir(spark)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        # Larger neighbours move below the smallest neighbour of the node.
        links = (
            links.select(F.col("low").alias("hub"), F.col("node").alias("other"))
            .join(smallest.withColumnRenamed("node", "hub"), "hub")
            .select(F.col("other").alias("node"), F.col("least").alias("low"))
        )
        # The remaining smaller neighbours, and the node itself, meet at the smallest one.
        lowest = links.groupBy("node").agg(F.min("low").alias("least"))
        links = (
            links.join(lowest, "node")
            .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
            .where("node <> low")
            .distinct()
            .checkpoint()
        )
        total = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if total[0] == 0 or state == tuple(total):
            return links.select("node", F.col("low").alias("component"))
        state = tuple(total)
