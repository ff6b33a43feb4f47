"""Statistics tables of the clean measurement table.

Each function takes the clean table (public column names) and returns one report. Groups with a
null key are left out. Rounded statistics use four decimals, ties to even on the binary value.
Means, deviations and quantiles all follow from counts of distinct results (see `quantiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions.parsing import round_half_even_4, season_ordinal
from tidewater.operators.quantiles import ROWS, distributions, value_counts
from tidewater.plans import build_sql as S


def _c(name: str):
    return F.col(f"`{name}`")


def _non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = _c(c).isNotNull() if cond is None else cond & _c(c).isNotNull()
    return df.where(cond)


def result_counts(clean: DataFrame) -> DataFrame:
    """Rows per type, test, unit, season and result: all that the statistics below need of the clean table.

    Written once, it serves them all in place of the clean table and is far smaller.
    """
    return clean.groupBy("Type", "Test", "Unit", "Season", "result").agg(F.count("*").alias(ROWS))


def test_statistics(clean: DataFrame) -> DataFrame:
    """Per (Test, Unit): count, min, max, mean, median, std, p10, p25, p75, p90 of `result`."""
    keys, probs = ["Test", "Unit"], {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    out = distributions(value_counts(clean, keys), keys, probs, ("median",))
    stats = ["min", "max", "mean", "median", "std", "p10", "p25", "p75", "p90"]
    return out.select(*keys, F.col("n").alias("count"), *[round_half_even_4(s).alias(s) for s in stats])


def type_test_stats(clean: DataFrame) -> DataFrame:
    """Per (Type, Test), units pooled: count, mean, median, std of `result`."""
    keys = ["Type", "Test"]
    out = distributions(value_counts(clean, keys), keys, {}, ("median",))
    return out.select(*keys, F.col("n").alias("count"), *[round_half_even_4(s).alias(s) for s in ("mean", "median", "std")])


def seasonal_stats(clean: DataFrame, dense: bool = True) -> DataFrame:
    """Per (Season, Test) over dated rows, units and years pooled: count, mean, median.

    With `dense`, every test with a dated row gets all four seasons; empty cells have count 0 and
    null mean and median. The grid is built by exploding the four season names per test, not by a
    cross join.
    """
    keys = ["Season", "Test"]
    stats = distributions(value_counts(clean, keys), keys, {}, ("median",)).select(*keys, F.col("n").alias("count"), "mean", "median")
    if dense:
        grid = stats.select("Test").distinct().select(
            F.explode(F.array(*[F.lit(s) for s in rules.SEASONS])).alias("Season"), "Test"
        )
        stats = grid.join(stats, keys, "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return stats.select(
        "Season", "Test", "count", round_half_even_4("mean").alias("mean"), round_half_even_4("median").alias("median")
    )


def sort_seasonal(report: DataFrame) -> DataFrame:
    """Order a seasonal report Winter, Spring, Summer, Autumn, then by test."""
    return report.orderBy(season_ordinal("Season"), "Test")


def monthly_test_series(clean: DataFrame) -> DataFrame:
    """Per (Test, Unit, month) over dated rows: n, mean and median of `result` (not rounded)."""
    rows = _non_null(clean, "Date", "Test", "Unit").withColumn("month", F.trunc(F.to_date("Date"), "month"))
    keys = ["Test", "Unit", "month"]
    return distributions(value_counts(rows, keys), keys, {}, ("median",)).select(*keys, "n", "mean", "median")


def rows_per_year(clean: DataFrame) -> DataFrame:
    """Clean rows per SourceYear (sample year, else file year), after deduplication."""
    return clean.groupBy("SourceYear").agg(F.count("*").alias("rows"))


def outlier_summary(clean: DataFrame) -> DataFrame:
    """Per (Test, Type) of flagged rows: count, min_val, max_val of the converted result."""
    flagged = clean.where(F.col("outlier_flag"))
    return flagged.groupBy("Test", "Type").agg(
        F.count("*").alias("count"), F.min("result").alias("min_val"), F.max("result").alias("max_val")
    )


def multi_unit_tests(clean: DataFrame) -> DataFrame:
    """Tests with two or more distinct units: the units sorted by code point and joined, and their number.

    The unit set per test is combined map-side, so it holds units, not rows.
    """
    rows = _non_null(clean, "Test", "Unit")
    per_test = rows.groupBy("Test").agg(F.array_sort(F.collect_set("Unit")).alias("_units"))
    return per_test.select(
        "Test", F.array_join("_units", ", ").alias("Units"), F.size("_units").cast("long").alias("n_units")
    ).where(F.col("n_units") > 1)


def type_mix_per_year(clean: DataFrame) -> DataFrame:
    """Per (SourceYear, Type): rows and their share of all clean rows of that year.

    One pass over the rows; year totals are a window over the small per-(year, type) counts.
    """
    per_type = clean.groupBy("SourceYear", "Type").agg(F.count("*").alias("rows"))
    year_rows = F.sum("rows").over(Window.partitionBy("SourceYear"))
    return (
        per_type.select("SourceYear", "Type", "rows", (F.lit(100.0) * F.col("rows") / year_rows).alias("pct"))
        .where(F.col("Type").isNotNull())
    )


# ---------------------------------------------------------------- reference SQL

def _mean_sql(x: str = '"result"') -> str:
    dec = f"TRY_CAST({x} AS DECIMAL(38,18))"
    return (
        f"coalesce(CASE WHEN count({dec}) = count({x}) AND abs(avg({x})) >= 1e-6 THEN CAST(CAST(sum({dec}) AS VARCHAR) AS DOUBLE)"
        f" / CAST(count({x}) AS DOUBLE) END, avg({x}))"
    )


def _round_sql(x: str) -> str:
    return f"round_even(({x}) * 10000.0, 0) / 10000.0"


def _quantile_sql(src: str, keys: list[str], probs: dict[str, float], medians: tuple[str, ...]) -> str:
    """SQL of per-group exact quantiles by row numbering (keys quoted)."""
    k = ", ".join(keys)
    picks = []
    outs = []
    for name, qv in probs.items():
        h = f"(CAST(n - 1 AS DOUBLE) * CAST({qv!r} AS DOUBLE))"
        picks.append(f"max(CASE WHEN r = floor({h}) THEN v END) AS {name}_a")
        picks.append(f"max(CASE WHEN r = least(floor({h}) + 1, n - 1) THEN v END) AS {name}_b")
        picks.append(f"any_value({h} - floor({h})) AS {name}_t")
        outs.append(
            f"CASE WHEN {name}_t = 0 THEN {name}_a WHEN {name}_t < 0.5 THEN {name}_a + ({name}_b - {name}_a) * {name}_t"
            f" ELSE {name}_b - ({name}_b - {name}_a) * (1.0 - {name}_t) END AS {name}"
        )
    for name in medians:
        picks.append(f"max(CASE WHEN r = (n - 1) // 2 THEN v END) AS {name}_a")
        picks.append(f"max(CASE WHEN r = n // 2 THEN v END) AS {name}_b")
        outs.append(f"CASE WHEN {name}_a = {name}_b THEN {name}_a ELSE ({name}_a + {name}_b) / 2.0 END AS {name}")
    return f"""(
  SELECT {k}, n, {', '.join(outs)} FROM (
    SELECT {k}, n, {', '.join(picks)} FROM (
      SELECT {k}, "result" AS v, row_number() OVER (PARTITION BY {k} ORDER BY "result") - 1 AS r,
             count(*) OVER (PARTITION BY {k}) AS n
      FROM {src}
    ) GROUP BY {k}, n
  )
)"""


_CLEAN = S.clean_ctes("full")

# Per (Test, Unit) distribution of the clean full-mode table.
TEST_STATISTICS_SQL = _CLEAN + f"""
, rows AS (SELECT * FROM clean WHERE "Test" IS NOT NULL AND "Unit" IS NOT NULL)
, q AS {_quantile_sql('rows', ['"Test"', '"Unit"'], {'p10': 0.1, 'p25': 0.25, 'p75': 0.75, 'p90': 0.9}, ('median',))}
, m AS (SELECT "Test", "Unit", count(*) AS "count", min("result") AS mn, max("result") AS mx,
               {_mean_sql()} AS mean, stddev_samp("result") AS std FROM rows GROUP BY "Test", "Unit")
SELECT m."Test", m."Unit", m."count", {_round_sql('mn')} AS "min", {_round_sql('mx')} AS "max",
       {_round_sql('mean')} AS mean, {_round_sql('q.median')} AS median, {_round_sql('std')} AS std,
       {_round_sql('p10')} AS p10, {_round_sql('p25')} AS p25, {_round_sql('p75')} AS p75, {_round_sql('p90')} AS p90
FROM m JOIN q ON m."Test" = q."Test" AND m."Unit" = q."Unit"
"""

# Per (Type, Test) summary of the clean full-mode table, units pooled.
TYPE_TEST_STATS_SQL = _CLEAN + f"""
, rows AS (SELECT * FROM clean WHERE "Type" IS NOT NULL AND "Test" IS NOT NULL)
, q AS {_quantile_sql('rows', ['"Type"', '"Test"'], {}, ('median',))}
, m AS (SELECT "Type", "Test", count(*) AS "count", {_mean_sql()} AS mean, stddev_samp("result") AS std
        FROM rows GROUP BY "Type", "Test")
SELECT m."Type", m."Test", m."count", {_round_sql('mean')} AS mean, {_round_sql('q.median')} AS median,
       {_round_sql('std')} AS std
FROM m JOIN q ON m."Type" = q."Type" AND m."Test" = q."Test"
"""

# Per (Season, Test) summary with the full season grid, of the clean full-mode table.
SEASONAL_STATS_SQL = _CLEAN + f"""
, rows AS (SELECT * FROM clean WHERE "Date" IS NOT NULL AND "Test" IS NOT NULL)
, q AS {_quantile_sql('rows', ['"Season"', '"Test"'], {}, ('median',))}
, m AS (SELECT "Season", "Test", count(*) AS "count", {_mean_sql()} AS mean FROM rows GROUP BY "Season", "Test")
, grid AS (SELECT s."Season", t."Test" FROM (SELECT DISTINCT "Test" FROM rows) t,
           (VALUES {', '.join(f"('{s}')" for s in rules.SEASONS)}) AS s("Season"))
SELECT g."Season", g."Test", coalesce(m."count", 0) AS "count", {_round_sql('m.mean')} AS mean,
       {_round_sql('q.median')} AS median
FROM grid g
LEFT JOIN m ON g."Season" = m."Season" AND g."Test" = m."Test"
LEFT JOIN q ON g."Season" = q."Season" AND g."Test" = q."Test"
"""

# Monthly count, mean and median per (Test, Unit) of the clean full-mode table.
MONTHLY_TEST_SERIES_SQL = _CLEAN + f"""
, rows AS (SELECT *, CAST(date_trunc('month', "Date") AS DATE) AS month FROM clean
           WHERE "Date" IS NOT NULL AND "Test" IS NOT NULL AND "Unit" IS NOT NULL)
, q AS {_quantile_sql('rows', ['"Test"', '"Unit"', 'month'], {}, ('median',))}
, m AS (SELECT "Test", "Unit", month, count(*) AS n, {_mean_sql()} AS mean FROM rows GROUP BY ALL)
SELECT m."Test", m."Unit", m.month, m.n, m.mean, q.median
FROM m JOIN q ON m."Test" = q."Test" AND m."Unit" = q."Unit" AND m.month = q.month
"""

# Clean rows per SourceYear.
ROWS_PER_YEAR_SQL = _CLEAN + 'SELECT "SourceYear", count(*) AS rows FROM clean GROUP BY "SourceYear"'

# Flagged rows per (Test, Type).
OUTLIER_SUMMARY_SQL = _CLEAN + """SELECT "Test", "Type", count(*) AS "count", min("result") AS min_val,
  max("result") AS max_val FROM clean WHERE outlier_flag GROUP BY "Test", "Type\""""

# Tests with several units, units sorted and joined.
MULTI_UNIT_TESTS_SQL = _CLEAN + """SELECT "Test", array_to_string(list_sort(list(DISTINCT "Unit")), ', ') AS "Units",
  CAST(count(DISTINCT "Unit") AS BIGINT) AS n_units
FROM clean WHERE "Test" IS NOT NULL AND "Unit" IS NOT NULL GROUP BY "Test" HAVING count(DISTINCT "Unit") > 1"""

# Share of clean rows per type within each SourceYear.
TYPE_MIX_PER_YEAR_SQL = _CLEAN + """SELECT t."SourceYear", t."Type", t.rows, 100.0 * t.rows / y.n AS pct
FROM (SELECT "SourceYear", "Type", count(*) AS rows FROM clean WHERE "Type" IS NOT NULL GROUP BY ALL) t
JOIN (SELECT "SourceYear", count(*) AS n FROM clean GROUP BY ALL) y ON t."SourceYear" = y."SourceYear\""""
