"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.rows import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of those."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``; a node without links to others
    has no row in the result. Two kinds of rewiring take turns until every
    component is a star around its least node, which takes a number of turns
    that grows with the logarithm of the longest path. Least nodes come from
    aggregates that combine before the shuffle, so the many links of one node
    are never gathered in a task. Each turn is written to the shared folder,
    which keeps plans short and survives lost executors."""
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = stored(_smaller_to_least(_larger_to_least(links)), "links")
