"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging


def _star(links: DataFrame, staging: Staging) -> DataFrame:
    """Hang every link's ends on the smallest neighbour of the link's first end.

    The minima are written before they are joined back, so that Spark can split the rows of a node with very
    many links over several tasks.
    """
    lowest = staging.keep(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    return links.join(lowest, "a")


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """node and component (its smallest member) for every node that has a link.

    `links` has two integer columns a and b; direction, repeats and self-links don't matter. Each round writes
    its links to the shared folder. The number of rounds grows with the logarithm of the longest chain.
    """
    ends = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staging.keep(ends.distinct())
    while True:
        # Done when every node hangs on one other node that itself hangs on none.
        roles = now.select(F.col("a").alias("node")).union(now.select(F.col("b").alias("node")).distinct())
        if roles.groupBy("node").count().where("count > 1").isEmpty():
            break
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, staging).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staging.keep(large.where("a != b").distinct())
        joined = _star(large, staging)
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", F.col("low").alias("b")))
        now = staging.keep(small.where("a != b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
