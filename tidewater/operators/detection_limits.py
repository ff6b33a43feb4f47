"""Statistics of results of which some are only known to lie below a detection limit.

Kaplan-Meier estimate for values censored from below: going down from the largest measured value, the share
of results below a value v is the product of 1 - d / r over all measured values u >= v, where d rows were
measured as u and r rows have a result of at most u, limits included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quantiles import with_running_total, with_value_ranges

QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}
#: Shares closer than this to a quantile's probability count as equal to it.
TOLERANCE = 1e-9


def detection_limit_statistics(clean: DataFrame) -> DataFrame:
    """One row per (Test, Unit): rows, rows below a limit, the largest limit and the quantiles.

    `clean` also carries `reported_qualifier`; '<' marks a limit, everything else a measured value. A
    quantile is the largest measured value with a smaller share below it, and null if the limits hide it.
    """
    keys = ["Test", "Unit"]
    is_limit = F.coalesce(F.col("reported_qualifier") == "<", F.lit(False))
    counts = clean.dropna(subset=keys).groupBy(*keys, F.col("result").alias("_v")).agg(
        F.count_if(~is_limit).alias("measured"), F.count_if(is_limit).alias("limits")
    )
    rows = F.col("measured") + F.col("limits")
    at_most = with_running_total(with_value_ranges(counts, keys), keys, rows, "at_most")
    # products are summed as logarithms; the least value has nothing below it
    share = F.when(F.col("measured") == F.col("at_most"), F.lit(float("-inf"))).otherwise(
        F.log1p(-F.col("measured") / F.col("at_most"))
    )
    placed = with_running_total(at_most, keys, share, "log_below", descending=True)
    below = F.when(F.col("measured") > 0, F.exp("log_below"))
    return placed.groupBy(*keys).agg(
        F.sum(rows).alias("n"), F.sum("limits").alias("n_below"),
        F.max(F.when(F.col("limits") > 0, F.col("_v"))).alias("max_limit"),
        *[F.max(F.when(below < q - TOLERANCE, F.col("_v"))).alias(name) for name, q in QUANTILES.items()],
    )
