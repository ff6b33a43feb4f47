"""Cheap approximate summaries for very large groups, with stated error bounds.

Both use mergeable sketches of fixed size per group (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind `percentile_approx` for quantiles), so memory per group does not
grow with its rows and partial aggregates combine across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_sites_per_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct site labels per SourceYear (relative standard deviation `rsd`), at least 1."""
    rows = clean.where(F.col("`Sampling Point`").isNotNull())
    return rows.groupBy("SourceYear").agg(
        F.greatest(F.approx_count_distinct("`Sampling Point`", rsd), F.lit(1)).cast("double").alias("sites_est")
    )


def approx_test_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (Test, Unit): exact n and approximate p10, median, p90 (each a value of the group).

    The rank of each returned value is within n / `accuracy` of the exact rank ceil(q * n).
    """
    rows = clean.where(F.col("Test").isNotNull() & F.col("Unit").isNotNull() & F.col("result").isNotNull())
    qs = F.percentile_approx("result", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("Test", "Unit").agg(F.count("*").alias("n"), qs.alias("_q")).select(
        "Test", "Unit", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p90")
    )
