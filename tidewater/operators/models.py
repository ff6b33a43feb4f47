"""Learned summaries of the clean table: site regions, anomaly scores, unit inference, forecasts.

Each model is fitted with distributed aggregates (or MLlib's k-means) and applied with joins, so
fitting cost grows with the rows and no group is gathered in one place. Baseline tables have one
row per group; the per-test fallbacks are small and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import parsing as P
from tidewater.functions import units as U
from tidewater.functions.parsing import is_finite
from tidewater.session import compiled_in_parts


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- site regions

def site_position_clustering(positions: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Group sites into `k` regions by k-means on their grid positions.

    Returns site, easting, northing, cluster, the cluster centre and the site's distance to it (m).
    Fewer sites than `k` give one cluster per site. The positions are stored first, as every step reads them.
    """
    with compiled_in_parts(positions.sparkSession):
        positions = positions.checkpoint()
    n_sites = positions.count()
    k = max(1, min(k, n_sites))
    features = VectorAssembler(inputCols=["easting", "northing"], outputCol="_xy").transform(positions)
    if k == 1:
        model_out = features.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=k, seed=seed, featuresCol="_xy", predictionCol="cluster").fit(features)
        model_out = model.transform(features)
    centres = model_out.groupBy("cluster").agg(
        F.avg("easting").alias("centre_easting"), F.avg("northing").alias("centre_northing")
    )
    out = model_out.drop("_xy").join(centres, "cluster")
    dist = F.sqrt(F.pow(F.col("easting") - F.col("centre_easting"), 2) + F.pow(F.col("northing") - F.col("centre_northing"), 2))
    return out.select("site", "easting", "northing", "cluster", "centre_easting", "centre_northing", dist.alias("distance_m"))


# ---------------------------------------------------------------- anomaly scores

# Distance between the quartiles of a normal distribution, in standard deviations.
QUARTILE_DISTANCE = 1.349


def result_anomaly_scores(clean: DataFrame, min_rows: int = 4, threshold: float = 3.5) -> DataFrame:
    """Score every clean row against the results of its site, test, unit and season.

    The baseline is the median, its spread the distance between the quartiles, which no error moves however
    large it is, while errors are fewer than a quarter of the results. Groups with fewer than `min_rows`
    other rows or without spread fall back to the same test, unit and season over all sites.
    score = (result - expected) / spread, in standard deviations of a normal distribution; `is_anomaly` when
    |score| > `threshold`. Infinite results never enter a baseline and are anomalies where there is one;
    missing keys are keys of their own; rows without a usable baseline get a null score.
    """
    keys = {"_site": "Sampling Point", "_test": "Test", "_unit": "Unit", "_season": "Season"}
    # a leading mark keeps missing keys apart from empty ones
    rows = clean.withColumns({k: F.coalesce(F.concat(F.lit("="), _c(c)), F.lit("")) for k, c in keys.items()})
    value = F.when(is_finite(F.col("result")), F.col("result"))

    def baseline(by: list[str], prefix: str) -> DataFrame:
        quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], 10_000)
        return rows.groupBy(*by).agg(F.count(value).alias(f"{prefix}_n"), quartiles.alias(f"{prefix}_q"))

    by_site, by_test = list(keys), [k for k in keys if k != "_site"]
    scored = rows.join(baseline(by_site, "_s"), by_site).join(baseline(by_test, "_t"), by_test)

    def usable(prefix: str) -> Column:
        others = F.col(f"{prefix}_n") - is_finite(F.col("result")).cast("int")  # infinite results are not among the counted
        return (others >= min_rows) & (F.col(f"{prefix}_q")[2] > F.col(f"{prefix}_q")[0])

    use_site, use_test = usable("_s"), usable("_t")
    quartiles = F.when(use_site, F.col("_s_q")).when(use_test, F.col("_t_q"))
    expected, spread = quartiles[1], (quartiles[2] - quartiles[0]) / QUARTILE_DISTANCE
    score = (F.col("result") - expected) / spread
    return scored.select(
        _c("Sampling Point"), "Test", "Unit", "Season", "Date", "result",
        expected.alias("expected"), spread.alias("spread"), score.alias("score"),
        F.when(use_site, F.lit("site")).when(use_test, F.lit("test")).alias("baseline"),
        F.coalesce(F.abs(score) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
        "source_file", "line_no",
    )


# ---------------------------------------------------------------- unit inference

def _magnitude(value: Column) -> Column:
    """Decimal order of magnitude of a value (floor of log10 |v|); -99 for zero, 99 for infinities."""
    a = F.abs(value)
    return (
        F.when(a == F.lit(0.0), F.lit(-99))
        .when(a == F.lit(float("inf")), F.lit(99))
        .otherwise(F.floor(F.log10(a)).cast("int"))
    )


def unit_training_rows(removal_stages: DataFrame) -> DataFrame:
    """Rows passing every filter, with Test, respelled raw unit (null if missing) and magnitude."""
    kept = removal_stages.where(F.col("removed_at") == 0).select(
        "source_file", "line_no", "Test", U.unit_spelling("Unit").alias("unit"),
        P.parse_number("result_text").alias("value"),
    )
    return kept.withColumn("magnitude", _magnitude(F.col("value")))


def fit_unit_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Most frequent unit per (Test, magnitude) and per Test, with its share (ties: unit ascending)."""
    labelled = train.where(F.col("unit").isNotNull() & F.col("Test").isNotNull())

    def most_frequent(keys: list[str]) -> DataFrame:
        counts = labelled.groupBy(*keys, "unit").agg(F.count("*").alias("_n"))
        w = Window.partitionBy(*keys)
        ranked = counts.withColumns(
            {
                "_rank": F.row_number().over(w.orderBy(F.desc("_n"), "unit")),
                "_share": F.col("_n") / F.sum("_n").over(w),
            }
        )
        return ranked.where(F.col("_rank") == 1).select(*keys, "unit", "_share")

    return most_frequent(["Test", "magnitude"]), most_frequent(["Test"])


def apply_unit_model(rows: DataFrame, by_magnitude: DataFrame, by_test: DataFrame) -> DataFrame:
    """Predict a unit for each row from its test and magnitude, falling back to the test alone."""
    m = by_magnitude.withColumnsRenamed({"unit": "_mu", "_share": "_ms"})
    t = by_test.withColumnsRenamed({"unit": "_tu", "_share": "_ts"})
    out = rows.join(m, ["Test", "magnitude"], "left").join(t, ["Test"], "left")
    return out.withColumns(
        {
            "predicted_unit": F.coalesce("_mu", "_tu"),
            "confidence": F.when(F.col("_mu").isNotNull(), F.col("_ms")).otherwise(F.col("_ts")),
            "basis": F.when(F.col("_mu").isNotNull(), F.lit("test+magnitude")).when(F.col("_tu").isNotNull(), F.lit("test")),
        }
    ).drop("_mu", "_ms", "_tu", "_ts")


def missing_unit_inference(removal_stages: DataFrame) -> DataFrame:
    """Predicted units of rows that pass every filter but have no unit."""
    rows = unit_training_rows(removal_stages)
    by_magnitude, by_test = fit_unit_model(rows)
    missing = rows.where(F.col("unit").isNull())
    return apply_unit_model(missing, by_magnitude, by_test).select(
        "source_file", "line_no", "Test", "value", "magnitude", "predicted_unit", "confidence", "basis"
    )


def unit_inference_accuracy(removal_stages: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Held-out accuracy: fit on rows with units outside the hold-out, predict the hold-out.

    The hold-out is every `holdout_every`-th row by a hash of (source_file, line_no). One row:
    held_out, predicted, correct, accuracy.
    """
    rows = unit_training_rows(removal_stages).where(F.col("unit").isNotNull() & F.col("Test").isNotNull())
    fold = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(holdout_every)) == 0
    train, test = rows.where(~fold), rows.where(fold)
    by_magnitude, by_test = fit_unit_model(train)
    pred = apply_unit_model(test, by_magnitude, by_test)
    return pred.agg(
        F.count("*").alias("held_out"),
        F.count("predicted_unit").alias("predicted"),
        F.count_if(F.col("predicted_unit") == F.col("unit")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))


# ---------------------------------------------------------------- forecasts

def monthly_mean_forecast(clean: DataFrame, min_trend_years: int = 3) -> DataFrame:
    """Next-year monthly means per (site, test, unit): month climatology plus a linear year trend.

    For each group, the mean of every (year, month) is computed; a month's forecast is the average
    of its yearly means shifted by the group's least-squares trend of annual means per year, from
    the average year of that month's history to the year after the group's last year. Groups with
    fewer than `min_trend_years` years of history have no trend.
    """
    keys = ["Sampling Point", "Test", "Unit"]
    rows = clean.where(_c("Date").isNotNull() & _c("Sampling Point").isNotNull() & _c("Test").isNotNull() & _c("Unit").isNotNull())
    monthly = rows.groupBy(*[_c(k) for k in keys], F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.avg("result").alias("m")
    )
    annual = monthly.groupBy(*[_c(k) for k in keys], "year").agg(F.avg("m").alias("a"))
    trend = annual.groupBy(*[_c(k) for k in keys]).agg(
        F.count("*").alias("years"), F.max("year").alias("last_year"),
        F.covar_samp(F.col("year").cast("double"), "a").alias("_cov"), F.var_samp(F.col("year").cast("double")).alias("_var"),
    ).withColumn("slope_per_year", F.when((F.col("_var") > 0) & (F.col("years") >= min_trend_years), F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0)))
    clim = monthly.groupBy(*[_c(k) for k in keys], "month").agg(
        F.avg("m").alias("clim"), F.avg(F.col("year").cast("double")).alias("mean_year"), F.count("*").alias("month_years")
    )
    out = clim.join(trend, keys)
    target = F.col("last_year") + F.lit(1)
    return out.select(
        *[_c(k) for k in keys],
        F.make_date(target, F.col("month"), F.lit(1)).alias("forecast_month"),
        (F.col("clim") + F.col("slope_per_year") * (target - F.col("mean_year"))).alias("forecast_mean"),
        "month_years", "years", "slope_per_year",
    )
