"""Which measured quantities rise and fall together in the same water samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans import build_sql as S

PAIR = ["test_a", "unit_a", "test_b", "unit_b"]


def sample_pairs(clean: DataFrame) -> DataFrame:
    """Every two results of one sample, in order of their tests. A sample holds each test at most once."""
    known = clean.withColumnRenamed("Sampling Point", "site").dropna(subset=["site", "Date", "Test", "Unit"])
    samples = known.groupBy("site", "Type", "Date").agg(
        F.sort_array(F.collect_list(F.struct("Test", "Unit", "result"))).alias("found")
    )

    def pair(a: Column, b: Column) -> Column:
        return F.struct(
            a.Test.alias("test_a"), a.Unit.alias("unit_a"), b.Test.alias("test_b"), b.Unit.alias("unit_b"),
            a.result.alias("a"), b.result.alias("b"),
        )

    later = F.flatten(F.transform(
        "found", lambda a, i: F.transform(F.slice("found", i + 2, F.size("found")), lambda b: pair(a, b))
    ))
    return samples.select(F.inline(later))


def centred_ranks(counted: DataFrame, side: str) -> DataFrame:
    """Per pair and different value of one side: twice its mean rank's distance from the middle rank.

    Ranks come from counts of values, so what is sorted per pair is its different values, not its samples.
    """
    values = counted.groupBy(*PAIR, side).agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*PAIR).orderBy(side))
    total = F.sum("n").over(Window.partitionBy(*PAIR))
    return values.select(*PAIR, side, (2 * up_to - F.col("n") - total).cast("double").alias(f"rank_{side}"))


def test_correlations(clean: DataFrame) -> DataFrame:
    """Spearman's rank correlation of every two tests over the samples that hold both."""
    counted = sample_pairs(clean).groupBy(*PAIR, "a", "b").agg(F.count("*").alias("n"))
    ranked = counted.join(centred_ranks(counted, "a"), [*PAIR, "a"]).join(centred_ranks(counted, "b"), [*PAIR, "b"])
    a, b, n = F.col("rank_a"), F.col("rank_b"), F.col("n")
    sums = ranked.groupBy(*PAIR).agg(
        F.sum("n").alias("n"), F.sum(n * a * b).alias("ab"), F.sum(n * a * a).alias("aa"), F.sum(n * b * b).alias("bb")
    )
    rho = F.when((F.col("aa") > 0) & (F.col("bb") > 0), F.col("ab") / F.sqrt("aa") / F.sqrt("bb"))
    return sums.select(*PAIR, "n", F.when(F.abs(rho) < 1e-9, 0.0).otherwise(rho).alias("rho"))


# ---------------------------------------------------------------- reference SQL

# Rank correlation of every two tests of the clean full-mode rows, from the ranks of all their samples.
TEST_CORRELATIONS_SQL = S.clean_ctes() + """, p AS (
  SELECT a."Test" AS test_a, a."Unit" AS unit_a, b."Test" AS test_b, b."Unit" AS unit_b, a.result AS x, b.result AS y
  FROM clean a JOIN clean b ON a."Sampling Point" = b."Sampling Point" AND a."Type" = b."Type" AND a."Date" = b."Date"
  AND a."Test" < b."Test" WHERE a."Unit" IS NOT NULL AND b."Unit" IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY test_a, unit_a, test_b, unit_b ORDER BY x)
    + (count(*) OVER (PARTITION BY test_a, unit_a, test_b, unit_b, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY test_a, unit_a, test_b, unit_b ORDER BY y)
    + (count(*) OVER (PARTITION BY test_a, unit_a, test_b, unit_b, y) - 1) / 2.0 AS ry FROM p)
SELECT test_a, unit_a, test_b, unit_b, count(*) AS n,
  CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(rx, ry) END AS rho FROM r GROUP BY 1, 2, 3, 4"""
