"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links ``a``-``b`` lead to.

    Two steps alternate: every node links its larger neighbours to its smallest
    one, then its smaller neighbours likewise.  Each pass roughly halves the
    longest path, until every component is a star around its smallest node.
    Nodes without links don't occur.
    """
    stars = materialise(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                        .where("node != to").distinct(), "component-links")
    mark = None
    while True:
        both = stars.union(stars.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = (both.join(lowest, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        stars = materialise(
            larger.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
            .where("node != to").union(lowest).distinct(), "component-links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct())
        mark = now
