"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a, b``) can reach.

    Returns ``node, component`` for every node that has a link to another one. Rounds of
    large-star and small-star steps turn each component into a star around its smallest
    node. A round joins and aggregates tables only; no neighbour list is ever gathered,
    so a node may have any number of links. Its joins are shuffled, never broadcast:
    every round would leave copies of the graph in the memory of the session.
    """
    a, b = F.col("a"), F.col("b")
    star = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = _signature(star)
    while True:
        either = star.union(star.select("low", "node")).toDF("at", "next")
        least = either.groupBy("at").agg(F.min("next").alias("least")).withColumn("least", F.least("least", "at"))
        large = either.join(least.hint("merge"), "at").where("next > at").select(F.col("next").alias("node"), F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least.hint("merge"), "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        star = small.union(least.toDF("node", "low")).distinct().checkpoint()
        if seen == (seen := _signature(star)):
            lows = star.select("low").distinct()
            return star.toDF("node", "component").union(lows.select("low", "low"))


def _signature(star: DataFrame) -> tuple:
    return tuple(star.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
