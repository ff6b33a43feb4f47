"""Exact means, deviations and interpolated quantiles per group without holding any group in one task.

A single test can hold a third of all rows, so neither `percentile` (one in-memory buffer per group)
nor a window over the whole group (one task per group) is safe. The plan here:

1. count rows per (group, value): a partially aggregated shuffle keyed by the value too, so a hot
   group spreads over every reducer and repeated values collapse;
2. cut each group's distinct values into up to `buckets` contiguous value ranges, using
   approximate percentiles of the distinct values as cut points (a bounded sketch per group);
3. sum counts per (group, bucket) - a table of at most groups x buckets rows - and turn the sums
   into each bucket's starting rank with a running sum per group;
4. rank values only within their (group, bucket) with a running sum, so the window partitions are
   bucket-sized, not group-sized;
5. pick the values whose rank interval holds a needed order statistic and interpolate.

Everything follows from the counts of step 1, so the rows themselves are read once. Means come from the sums
of the value ranges, deviations from a second look at the counted values once the mean is known.

Interpolation follows numpy's linear method: h = (n - 1) q, i = floor(h), t = h - i,
x_i + (x_{i+1} - x_i) t for t < 0.5, else x_{i+1} - (x_{i+1} - x_i)(1 - t). A median is the
midpoint (x_a + x_b) / 2 of the middle pair (the middle value for odd n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_BUCKETS = 32
# Parts into which each group's values are dealt when they meet the group's cut points.
SALTS = 32
# Column of an already counted table that says how many rows each of its own stands for.
ROWS = "_rows"
# Decimals keep 18 places, which gives means from here on at least twelve digits.
LEAST_EXACT_MEAN = 1e-6


def _lerp(a: Column, b: Column, t: Column) -> Column:
    diff = b - a
    infinite = F.lit(float("inf"))
    return F.when((a == b) | (F.abs(a) == infinite), a).when(F.abs(b) == infinite, b).when(t < F.lit(0.5), a + diff * t).otherwise(b - diff * (F.lit(1.0) - t))


def with_value_ranges(counts: DataFrame, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds `_b`, the number of the value range of its group in which each distinct value `_v` lies."""
    # Cut points: approximate quantiles of each group's distinct values.
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx("_v", cut_probs, 2000).alias("_cuts"))
    # Every group's values meet its cut points in several parts, so that no task gets a whole group.
    cuts = cuts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    counts = counts.withColumn("_salt", F.pmod(F.hash("_v"), F.lit(SALTS))).join(cuts, [*keys, "_salt"]).drop("_salt")
    return counts.withColumn("_b", F.size(F.filter("_cuts", lambda x: x < F.col("_v")))).drop("_cuts")


def with_running_total(
    ranged: DataFrame, keys: list[str], amount: Column, name: str, descending: bool = False
) -> DataFrame:
    """Adds the sum of `amount` over the group's values up to and including each one, in order of `_v`.

    Sums run within value ranges and start from the total of the ranges before, so no task holds a group.
    """

    def order(c: str) -> Column:
        return F.desc(c) if descending else F.asc(c)

    by_range = Window.partitionBy(*keys).orderBy(order("_b")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "_b").agg(F.sum(amount).alias("_total")).select(
        *keys, "_b", F.sum("_total").over(by_range).alias("_start")
    )
    within = Window.partitionBy(*keys, "_b").orderBy(order("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(amount).over(within) + F.coalesce("_start", F.lit(0))
    return ranged.join(starts, [*keys, "_b"]).withColumn(name, total).drop("_start")


def value_counts(df: DataFrame, group_cols: list[str], value_col: str = "result") -> DataFrame:
    """Rows per group and distinct value (`_v`, `_c`), leaving out null values and null group keys.

    A `df` that is counted already says in ROWS how many rows each of its own stands for.
    """
    present = F.col(f"`{value_col}`").isNotNull()
    for c in group_cols:
        present = present & F.col(f"`{c}`").isNotNull()
    rows = F.sum(ROWS) if ROWS in df.columns else F.count("*")
    return df.where(present).groupBy(*[F.col(f"`{c}`") for c in group_cols], F.col(f"`{value_col}`").alias("_v")).agg(rows.alias("_c"))


def group_mean(by_group: WindowSpec) -> Column:
    """The mean of a group from the sums of its value ranges, whatever their order.

    Values are summed as decimals, so that a mean on a rounding tie rounds the same way on every run. The
    ordinary sum is taken where a value does not fit a decimal, or the mean is too small for its digits.
    """
    n = F.sum("_bc").over(by_group)
    exact = F.try_sum("_exact").over(by_group).cast("double") / n
    fits = (F.sum("_unfit").over(by_group) == 0) & (F.abs(exact) >= LEAST_EXACT_MEAN)
    return F.when(fits, exact).otherwise(F.sum("_plain").over(by_group) / n)


def distributions(
    counts: DataFrame, keys: list[str], probs: dict[str, float], medians: tuple[str, ...] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per group of `value_counts`: n, min, max, mean, std (of a sample), and the named quantiles."""
    counts = with_value_ranges(counts, keys, buckets)
    fitting = F.col("_v").try_cast("decimal(27,18)")
    per_bucket = counts.groupBy(*keys, "_b").agg(
        F.sum("_c").alias("_bc"), F.min("_v").alias("_least"), F.max("_v").alias("_most"),
        F.try_sum(fitting * F.col("_c").cast("decimal(10,0)")).alias("_exact"),
        F.count_if(fitting.isNull()).alias("_unfit"), F.sum(F.col("_v") * F.col("_c")).alias("_plain"),
    )
    by_group = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "_b",
        (F.sum("_bc").over(by_group.orderBy("_b")) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(by_group).alias("n"),
        F.min("_least").over(by_group).alias("min"), F.max("_most").over(by_group).alias("max"),
        group_mean(by_group).alias("mean"),
    )
    ranked = counts.join(offsets, [*keys, "_b"], "inner")
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_hi", F.col("_off") + F.sum("_c").over(within)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )
    # The row covers 0-based ranks [_lo, _hi).

    def covers(rank: Column) -> Column:
        return (F.col("_lo") <= rank) & (rank < F.col("_hi"))

    n = F.col("n")
    picks: list[Column] = []
    for name, qv in probs.items():
        h = (n - F.lit(1)).cast("double") * F.lit(float(qv))
        i = F.floor(h)
        j = F.least(i + F.lit(1), n - F.lit(1))
        picks += [F.max(F.when(covers(i), F.col("_v"))).alias(f"_{name}_a"),
                  F.max(F.when(covers(j), F.col("_v"))).alias(f"_{name}_b"),
                  F.first(h - i).alias(f"_{name}_t")]
    for name in medians:
        lo = F.floor((n - F.lit(1)) / F.lit(2))
        hi = F.floor(n / F.lit(2))
        picks += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"_{name}_a"),
                  F.max(F.when(covers(hi), F.col("_v"))).alias(f"_{name}_b")]
    squares = F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), F.lit(2.0)))
    whole = [F.first(c).alias(c) for c in ("n", "min", "max", "mean")]
    picked = ranked.groupBy(*keys).agg(*whole, squares.alias("_squares"), *picks)

    std = F.when(n > 1, F.sqrt(F.col("_squares") / (n - F.lit(1)))).alias("std")
    out = [*[F.col(f"`{k}`") for k in keys], "n", "min", "max", "mean", std]
    for name in probs:
        a, b, t = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_t")
        out.append(F.when(t == F.lit(0.0), a).otherwise(_lerp(a, b, t)).alias(name))
    for name in medians:
        a, b = F.col(f"_{name}_a"), F.col(f"_{name}_b")
        out.append(F.when(a == b, a).otherwise((a + b) / F.lit(2.0)).alias(name))
    return picked.select(*out)


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float], medians: tuple[str, ...] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per group with `n` and a column per entry of `probs` (name -> q) and `medians`.

    Rows with a null value or a null group key are ignored; groups with no such row are absent.
    """
    found = distributions(value_counts(df, group_cols, value_col), group_cols, probs, medians, buckets)
    return found.select(*[F.col(f"`{c}`") for c in (*group_cols, "n", *probs, *medians)])
