"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b",
                         name: str = "id") -> DataFrame:
    """``name`` and ``root``, the smallest id of its component, for every id that
    ``links`` joins to another one. Ids are numbers or text; a link with a null
    end joins nothing.

    Every round first points the larger neighbours of each id at its smallest
    neighbour, then does the same with its smaller ones, until nothing
    changes. Both steps only need minima and joins, so the many links of a hub
    are never gathered in one task, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = cut_lineage(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.join(nearest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        large = cut_lineage(large.distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").where("v <> low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(lowest.select("u", F.col("low").alias("v"))))
        edges = cut_lineage(small.distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias(name), F.col("v").alias("root")).distinct()
    return cut_lineage(edges.select(F.col("u").alias(name), F.col("v").alias("root"))
                       .unionByName(roots))
