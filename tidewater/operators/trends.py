"""Rising and falling results per site: the seasonal Mann-Kendall test with Sen's slope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import is_finite

#: Medians tie when they differ by at most this share of the larger one.
TIE = 1e-9
#: Size of z from which a trend is significant at 5%.
SIGNIFICANT = 1.96


def _tied(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= TIE * F.greatest(F.abs(a), F.abs(b))


def site_trends(clean: DataFrame) -> DataFrame:
    """One row per site, test and unit with results of one season in several years.

    Results are reduced to the median of each season of a year; only medians of the same season are compared,
    so the seasons' own differences don't count. A group then has at most four medians a year, which is why its
    pairs are worked out in one row.
    """
    group = ["sampling_point", "Test", "Unit"]
    dated = clean.withColumnRenamed("Sampling Point", "sampling_point").dropna(subset=[*group, "Date"])
    medians = dated.where(is_finite(F.col("result"))).groupBy(*group, "Season", F.year("Date").alias("year")).agg(
        F.median("result").alias("m")
    )
    seasons = medians.groupBy(*group, "Season").agg(F.sort_array(F.collect_list(F.struct("year", "m"))).alias("points"))

    def compare(a: Column, b: Column) -> Column:
        sign = F.when(_tied(a.m, b.m), 0).when(b.m > a.m, 1).otherwise(-1)
        return F.struct(sign.alias("sign"), ((b.m - a.m) / (b.year - a.year)).alias("slope"))

    n = F.size("points")
    pairs = F.flatten(F.transform(
        "points", lambda a, i: F.transform(F.slice("points", i + 2, n), lambda b: compare(a, b))
    ))

    def tie_share(a: Column) -> Column:
        """What a median takes from the variance for the set of tied ones it belongs to."""
        t = F.size(F.filter("points", lambda b: _tied(a.m, b.m)))
        return (t - 1) * (2 * t + 5) / 18

    ties = F.aggregate(F.transform("points", tie_share), F.lit(0.0), lambda total, x: total + x)
    compared = seasons.select(
        *group, pairs.alias("pairs"), (n * (n - 1) * (2 * n + 5) / 18 - ties).alias("variance"),
        F.array_max(F.transform("points", lambda p: F.abs(p.m))).alias("largest"),
    )
    tested = compared.groupBy(*group).agg(
        F.flatten(F.collect_list("pairs")).alias("pairs"), F.sum("variance").alias("variance"), F.max("largest").alias("largest")
    ).where(F.size("pairs") > 0)
    tested = tested.withColumns({
        "s": F.aggregate("pairs", F.lit(0).cast("long"), lambda total, p: total + p.sign),
        "slopes": F.array_sort(F.transform("pairs", lambda p: p.slope)),
        "n": F.size("pairs"),
    })
    middle = (
        F.get("slopes", F.floor((F.col("n") - 1) / 2).cast("int")) + F.get("slopes", F.floor(F.col("n") / 2).cast("int"))
    ) / 2
    z = F.when(F.col("s") == 0, F.lit(0.0)).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return tested.withColumns({"z": z, "slope": middle}).select(
        *group, F.col("n").cast("long").alias("pairs"), "s", "z",
        F.when(F.col("z") > SIGNIFICANT, "up").when(F.col("z") < -SIGNIFICANT, "down").otherwise("none").alias("trend"),
        F.when(F.abs("slope") < TIE * F.col("largest"), F.lit(0.0)).otherwise(F.col("slope")).alias("slope"),
    )
