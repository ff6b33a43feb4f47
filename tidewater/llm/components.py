"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked node `id` with its `component`, the smallest node it reaches.

    Each round points the larger neighbours of every node at the smallest one, then does the same for
    the smaller neighbours, until nothing changes; the number of rounds grows with the logarithm of the
    longest chain. No node's neighbours are ever gathered in one place.
    """
    known = None
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"))
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == known:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        known = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(
            smaller.where("a <> b").unionByName(lowest.withColumnRenamed("low", "b")).distinct()
        )
