"""Let the members of a bucket meet each other in blocks, however many a bucket has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pools(members: DataFrame, size: int) -> DataFrame:
    """The members (bucket, component, ...) with `pool`, their component where it fills a block of the bucket."""
    large = members.groupBy("bucket", "component").count().where(F.col("count") >= size)
    pools = large.select("bucket", "component", F.col("component").alias("pool"))
    return members.join(pools, ["bucket", "component"], "left")


def meeting_blocks(members: DataFrame, size: int) -> DataFrame:
    """The members of each bucket once for every pair of blocks in which they meet: (bucket, low, high, block).

    Blocks have about `size` members. Those with a pool are not compared with others of the same pool, so a
    large group of members that belong together already costs no more than its size. Further columns of
    `members` are carried along.
    """
    brought = [c for c in members.columns if c not in ("bucket", "pool")]
    members = members.withColumn("pool", F.struct("pool"))  # unlike a plain null, a struct around it equals itself
    sizes = members.groupBy("bucket", "pool").agg(F.ceil(F.count("*") / size).alias("parts"))
    block = F.xxhash64("pool.pool", "part")
    blocks = sizes.select("bucket", "pool", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
        "bucket", F.col("pool").alias("other_pool"), block.alias("other")
    )
    placed = members.join(sizes, ["bucket", "pool"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    apart = F.col("pool.pool").isNull() | ~F.col("pool").eqNullSafe(F.col("other_pool"))
    return placed.withColumn("block", block).join(blocks, "bucket").where(apart).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *brought
    )
