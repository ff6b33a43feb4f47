"""Quality and audit tables of one build: frequencies, coverage, checks, row accounting.

Inputs are the DataFrames of a `CleanBuild` (clean table, rows with their removal stage, the
pre-deduplication rows). Whole-table figures are single global aggregates (one partial aggregate
per task, then one tiny merge); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions import units as U
from tidewater.functions.parsing import is_finite
from tidewater.plans import build_sql as S


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of `df` (equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def top_values(clean: DataFrame, column: str, k: int) -> DataFrame:
    """The `k` most frequent non-null values of `column`: value, rows, pct of all clean rows.

    pct counts every clean row, including rows where the column is null. Ties in rows are broken
    by the value ascending. Planned as a distributed top-k over the per-value counts.
    """
    counts = clean.where(_c(column).isNotNull()).groupBy(_c(column)).agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.desc("rows"), _c(column)).limit(k)
    total = clean.agg(F.count("*").alias("_total"))
    return _attach_one_row(top, total).select(
        _c(column), "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("pct")
    )


def top_types(clean: DataFrame, k: int = 15) -> DataFrame:
    return top_values(clean, "Type", k)


def top_tests(clean: DataFrame, k: int = 20) -> DataFrame:
    return top_values(clean, "Test", k)


def top_units(clean: DataFrame, k: int = 25) -> DataFrame:
    return top_values(clean, "Unit", k)


def overview(clean: DataFrame) -> DataFrame:
    """One row of whole-table figures shared by the coverage, overview and summary tables.

    Rows are first counted per combination of the columns whose values are to be told apart. Distinct counts
    multiply what they read, and then read those combinations only.
    """
    told_apart = {"unique_sampling_points": "Sampling Point", "unique_tests": "Test", "unique_types": "Type",
                  "unique_units": "Unit", "years_covered": "SourceYear"}
    flagged = F.count_if(F.coalesce("outlier_flag", F.lit(False))) if "outlier_flag" in clean.columns else F.lit(0).cast("long")
    combinations = clean.groupBy(*[_c(c) for c in told_apart.values()]).agg(
        F.count("*").alias("_rows"), F.min("Date").alias("_first"), F.max("Date").alias("_last"),
        F.count("Latitude").alias("_placed"), flagged.alias("_flagged"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return combinations.agg(
        total("_rows").alias("total_rows"), *[F.count_distinct(_c(c)).alias(name) for name, c in told_apart.items()],
        F.min("_first").alias("date_min"), F.max("_last").alias("date_max"),
        F.min("SourceYear").alias("year_min"), F.max("SourceYear").alias("year_max"),
        total("_placed").alias("rows_with_coordinates"), total("_flagged").alias("outliers_flagged"),
    )


def coverage(clean: DataFrame, mode: str = "full", figures: DataFrame | None = None) -> DataFrame:
    """Nine coverage metrics as (Metric, Value) text pairs, from the `overview` if that is given."""
    row = figures or overview(clean)
    metrics = [
        ("Total Rows", F.col("total_rows").cast("string")),
        ("Unique Sampling Points", F.col("unique_sampling_points").cast("string")),
        ("Unique Tests", F.col("unique_tests").cast("string")),
        ("Unique Types", F.col("unique_types").cast("string")),
        ("Unique Units", F.col("unique_units").cast("string")),
        ("Date Range Start", F.date_format("date_min", "yyyy-MM-dd")),
        ("Date Range End", F.date_format("date_max", "yyyy-MM-dd")),
        ("Years Covered", F.col("years_covered").cast("string")),
        ("Mode", F.lit(mode.strip().upper())),
    ]
    pairs = F.array(*[F.struct(F.lit(m).alias("Metric"), v.alias("Value")) for m, v in metrics])
    return row.select(F.inline(pairs))


def qa_overview(clean: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """One row: size, distinct counts, date and year ranges, coordinate coverage; from the `overview` if given."""
    return (figures or overview(clean)).select(
        "total_rows", "unique_sampling_points", "unique_tests", "unique_types", "unique_units",
        F.to_date("date_min").alias("date_start"), F.to_date("date_max").alias("date_end"),
        "year_min", "year_max", "rows_with_coordinates",
        F.try_divide(F.lit(100.0) * F.col("rows_with_coordinates"), F.col("total_rows")).alias("pct_with_coordinates"),
    )


def qa_checks(clean: DataFrame, outlier_pct_limit: float = 5.0) -> DataFrame:
    """Four computed checks: duplicate keys, null results, null dates, outlier share."""
    has_flag = "outlier_flag" in clean.columns
    # grouped by the key, rows stay where the removal of duplicates has put them
    per_key = clean.groupBy(*[_c(k) for k in rules.DEDUP_KEY]).agg(
        F.count("*").alias("_rows"), F.count_if(F.col("result").isNull()).alias("_null_results"),
        (F.count_if(F.coalesce("outlier_flag", F.lit(False))) if has_flag else F.lit(0).cast("long")).alias("_outliers"),
    )

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    row = per_key.agg(
        total("_rows").alias("_n"), total(F.col("_rows") - 1).alias("duplicate_keys"), total("_null_results").alias("null_results"),
        total(F.when(F.col("Date").isNull(), F.col("_rows"))).alias("null_dates"), total("_outliers").alias("outliers"),
    )

    def pct(c: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(c), F.col("_n"))

    checks = [
        ("duplicate_keys", F.when(F.col("duplicate_keys") == 0, "PASS").otherwise("FAIL")),
        ("null_results", F.when(F.col("null_results") == 0, "PASS").otherwise("FAIL")),
        ("null_dates", F.when(F.col("null_dates") == 0, "PASS").otherwise("WARNING")),
        ("outliers", F.when(pct("outliers") >= F.lit(outlier_pct_limit), "CHECK").otherwise("OK")),
    ]
    items = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(name).alias("n"), pct(name).alias("pct"), status.alias("status"))
          for name, status in checks]
    )
    return row.select(F.inline(items))


def rare_test_summary(frequencies: DataFrame, min_test_count: int) -> DataFrame:
    """Distinct tests found, kept and dropped by the frequency threshold."""
    kept = F.col("n") >= F.lit(min_test_count) if min_test_count > 0 else F.lit(True)
    return frequencies.agg(
        F.count("*").alias("tests_found"), F.count_if(kept).alias("tests_kept"), F.count_if(~kept).alias("tests_dropped")
    )


def duplicate_conflicts(staged: DataFrame) -> DataFrame:
    """Rows removed as duplicates whose unit or result differs from that of the row kept for their key.

    `staged` holds the rows before deduplication. Results within 1e-9 of the larger size are equal, as are
    equal infinities; a missing unit equals only a missing unit.
    """
    key = Window.partitionBy(*[_c(k) for k in rules.DEDUP_KEY]).orderBy("file_year", "line_no")
    kept = F.first(F.struct("source_file", "line_no", "result", "Unit")).over(key)
    rows = staged.withColumns({"_kept": kept, "_place": F.row_number().over(key)}).where("_place > 1")
    x, y = F.col("result"), F.col("_kept.result")
    same = (x == y) | (F.abs(x - y) <= 1e-9 * F.greatest(F.abs(x), F.abs(y))) & is_finite(x) & is_finite(y)
    return rows.where(~same | ~F.col("Unit").eqNullSafe(F.col("_kept.Unit"))).select(
        "source_file", "line_no", "Date", _c("Sampling Point").alias("sampling_point"), "Type", "Test",
        x.alias("removed_result"), F.col("Unit").alias("removed_unit"),
        F.col("_kept.source_file").alias("kept_source_file"), F.col("_kept.line_no").alias("kept_line_no"),
        y.alias("kept_result"), F.col("_kept.Unit").alias("kept_unit"),
    )


def unit_consistency(clean: DataFrame) -> DataFrame:
    """Tests with several units, units listed in the order of their first clean row in read order.

    The first line of each file year comes first, as the least of plain numbers needs no sorted rows.
    """
    rows = clean.where(_c("Test").isNotNull() & _c("Unit").isNotNull())
    first_lines = rows.groupBy("Test", "Unit", "file_year").agg(F.min("line_no").alias("line_no"))
    first_seen = first_lines.groupBy("Test", "Unit").agg(F.min(F.struct("file_year", "line_no")).alias("_first"))
    per_test = first_seen.groupBy("Test").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col("Unit")))).alias("_units")
    )
    return per_test.select(
        "Test",
        F.array_join(F.transform("_units", lambda x: x["Unit"]), ", ").alias("units"),
        F.size("_units").cast("long").alias("n_units"),
    ).where(F.col("n_units") > 1)


def stage_counts(removal_stages: DataFrame) -> DataFrame:
    """Rows per (file, removal stage) in one pass over the raw rows: the basis of all row accounting.

    Columns: source_file, removed_at (0 = kept), rows, and for kept rows the late re-checks
    (late_type: not a water type; late_null: no numeric result), which a complete first pass
    leaves at 0. The table has at most files x stages rows.
    """
    from tidewater.operators.cleaning import has_result, is_water_type

    kept = F.col("removed_at") == 0
    return removal_stages.groupBy("source_file", "removed_at").agg(
        F.count("*").alias("rows"),
        F.count_if(kept & ~is_water_type()).alias("late_type"),
        F.count_if(kept & ~has_result()).alias("late_null"),
    )


def _totals(counts: DataFrame, n_stages: int) -> DataFrame:
    """One row from the stage counts: raw rows, rows removed per stage 1..n-1, kept rows, late checks."""
    return counts.agg(
        F.sum("rows").alias("raw"),
        *[F.coalesce(F.sum(F.when(F.col("removed_at") == i, F.col("rows"))), F.lit(0)).alias(f"s{i}")
          for i in range(1, n_stages)],
        F.coalesce(F.sum(F.when(F.col("removed_at") == 0, F.col("rows"))), F.lit(0)).alias("kept"),
        F.sum("late_type").alias("late_type_removals"),
        F.sum("late_null").alias("late_null_results"),
    )


def file_retention(counts: DataFrame, choice: list[tuple[int, str]]) -> DataFrame:
    """Per chosen file: raw rows, rows passing every filter before deduplication, removed, pct kept."""
    spark = counts.sparkSession
    files = spark.createDataFrame(choice, "year int, file_name string")
    per_file = counts.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum("rows").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("removed_at") == 0, F.col("rows"))), F.lit(0)).alias("clean_rows"),
    )
    joined = files.join(per_file, "file_name", "left").fillna(0, ["raw_rows", "clean_rows"])
    return joined.select(
        "year", "file_name", F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("clean_rows").cast("long").alias("clean_rows"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("long").alias("removed"),
        F.when(F.col("raw_rows") > 0, F.lit(100.0) * F.col("clean_rows") / F.col("raw_rows"))
        .otherwise(F.lit(0.0)).alias("pct_kept"),
    )


def filter_funnel(counts: DataFrame, clean: DataFrame, stages: tuple[str, ...]) -> DataFrame:
    """One row per stage, in build order: rows_in, rows_removed, rows_out (duplicates last)."""
    n = len(stages)
    row = _attach_one_row(_totals(counts, n), clean.agg(F.count("*").alias("final"))).withColumn(
        f"s{n}", F.col("kept") - F.col("final")
    )
    items = []
    before = F.col("raw")
    for i, name in enumerate(stages, start=1):
        removed = F.col(f"s{i}")
        items.append(F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), before.cast("long").alias("rows_in"),
                              removed.cast("long").alias("rows_removed"), (before - removed).cast("long").alias("rows_out")))
        before = before - removed
    return row.select(F.inline(F.array(*items)))


def run_audit(counts: DataFrame, clean_with_grid: DataFrame, n_stages: int) -> DataFrame:
    """Totals of one build as (metric, value) pairs.

    The late checks repeat the type and result checks on the rows that passed the filters, so a
    complete first pass shows 0 for them.
    """
    totals = _totals(counts, n_stages).select(
        F.col("raw").alias("raw_rows"), F.col("kept").alias("rows_before_dedup"),
        "late_type_removals", "late_null_results",
    )
    pairs = clean_with_grid.where(F.col("Easting").isNotNull() & F.col("Northing").isNotNull()).select(
        "Easting", "Northing"
    ).distinct().agg(F.count("*").alias("coordinate_pairs_converted"))
    post = clean_with_grid.agg(F.count("*").alias("clean_rows"), F.count("Latitude").alias("rows_with_coordinates"))
    row = _attach_one_row(_attach_one_row(totals, pairs), post).withColumn(
        "duplicates_removed", F.col("rows_before_dedup") - F.col("clean_rows")
    )
    names = ["raw_rows", "rows_before_dedup", "late_type_removals", "late_null_results", "duplicates_removed",
             "clean_rows", "coordinate_pairs_converted", "rows_with_coordinates"]
    items = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value")) for n in names])
    return row.select(F.inline(items))


def run_result_summary(
    counts: DataFrame, clean: DataFrame, n_stages: int, figures: DataFrame | None = None
) -> DataFrame:
    """One-row data-quality summary of a run, as the build returns it; from the `overview` if that is given."""
    row = _attach_one_row(_totals(counts, n_stages), figures or overview(clean))
    return row.select(
        F.col("total_rows").alias("final_rows"), F.col("raw").cast("long").alias("total_raw_rows"),
        (F.col("kept") - F.col("total_rows")).cast("long").alias("duplicates_removed"),
        "unique_sampling_points", "unique_tests", "unique_types", "unique_units",
        "date_min", "date_max", "outliers_flagged", F.col("rows_with_coordinates").alias("records_with_coordinates"),
    )


def raw_unit_spellings(removal_stages: DataFrame) -> DataFrame:
    """Per raw unit text of rows passing every filter: the standard unit, the factor, rows."""
    kept = removal_stages.where((F.col("removed_at") == 0) & F.col("Unit").isNotNull())
    per_spelling = kept.groupBy(F.col("Unit").alias("raw_unit")).agg(F.count("*").alias("rows"))
    spelled = U.unit_spelling("raw_unit")
    return per_spelling.select(
        "raw_unit", U.converted_unit(spelled).alias("unit_std"), U.conversion_factor(spelled).alias("factor"), "rows"
    )


# ---------------------------------------------------------------- reference SQL

_CLEAN = S.clean_ctes("full")


def _top_sql(column: str, k: int) -> str:
    return _CLEAN + f"""SELECT t."{column}", t.rows, 100.0 * t.rows / (SELECT count(*) FROM clean) AS pct FROM (
  SELECT "{column}", count(*) AS rows FROM clean WHERE "{column}" IS NOT NULL GROUP BY 1
  ORDER BY rows DESC, "{column}" LIMIT {k}) t"""


# The 15 most frequent types, 20 tests and 25 units of the clean full-mode table.
TOP_TYPES_SQL = _top_sql("Type", 15)
TOP_TESTS_SQL = _top_sql("Test", 20)
TOP_UNITS_SQL = _top_sql("Unit", 25)

_OVERVIEW_SQL = """SELECT count(*) AS total_rows, count(DISTINCT "Sampling Point") AS unique_sampling_points,
  count(DISTINCT "Test") AS unique_tests, count(DISTINCT "Type") AS unique_types,
  count(DISTINCT "Unit") AS unique_units, min("Date") AS date_min, max("Date") AS date_max,
  count(DISTINCT "SourceYear") AS years_covered, min("SourceYear") AS year_min, max("SourceYear") AS year_max,
  count("Latitude") AS rows_with_coordinates, count_if(outlier_flag) AS outliers_flagged FROM clean"""

# Nine coverage metrics of the clean full-mode table.
COVERAGE_SQL = _CLEAN + f""", o AS ({_OVERVIEW_SQL})
SELECT * FROM (VALUES (1, 'Total Rows'), (2, 'Unique Sampling Points'), (3, 'Unique Tests'), (4, 'Unique Types'),
  (5, 'Unique Units'), (6, 'Date Range Start'), (7, 'Date Range End'), (8, 'Years Covered'), (9, 'Mode')) m(i, "Metric")
CROSS JOIN LATERAL (SELECT CASE m.i WHEN 1 THEN CAST(total_rows AS VARCHAR) WHEN 2 THEN CAST(unique_sampling_points AS VARCHAR)
  WHEN 3 THEN CAST(unique_tests AS VARCHAR) WHEN 4 THEN CAST(unique_types AS VARCHAR) WHEN 5 THEN CAST(unique_units AS VARCHAR)
  WHEN 6 THEN strftime(date_min, '%Y-%m-%d') WHEN 7 THEN strftime(date_max, '%Y-%m-%d')
  WHEN 8 THEN CAST(years_covered AS VARCHAR) ELSE 'FULL' END AS "Value" FROM o)"""

# One-row overview of the clean full-mode table.
QA_OVERVIEW_SQL = _CLEAN + f""", o AS ({_OVERVIEW_SQL})
SELECT total_rows, unique_sampling_points, unique_tests, unique_types, unique_units,
  CAST(date_min AS DATE) AS date_start, CAST(date_max AS DATE) AS date_end, year_min, year_max,
  rows_with_coordinates, 100.0 * rows_with_coordinates / total_rows AS pct_with_coordinates FROM o"""

# Four checks of the clean full-mode table.
QA_CHECKS_SQL = _CLEAN + """, c AS (SELECT count(*) AS n,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT "Date", "Sampling Point", "Type", "Test" FROM clean)) AS dup,
  count_if("result" IS NULL) AS nres, count_if("Date" IS NULL) AS ndate, count_if(outlier_flag) AS nout FROM clean)
SELECT 'duplicate_keys' AS "check", dup AS n, 100.0 * dup / n AS pct, CASE WHEN dup = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL SELECT 'null_results', nres, 100.0 * nres / n, CASE WHEN nres = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'null_dates', ndate, 100.0 * ndate / n, CASE WHEN ndate = 0 THEN 'PASS' ELSE 'WARNING' END FROM c
UNION ALL SELECT 'outliers', nout, 100.0 * nout / n, CASE WHEN 100.0 * nout / n < 5 THEN 'OK' ELSE 'CHECK' END FROM c"""

# Tests with several units in first-seen read order.
UNIT_CONSISTENCY_SQL = _CLEAN + """SELECT "Test", string_agg("Unit", ', ' ORDER BY fy, ln) AS units,
  CAST(count(*) AS BIGINT) AS n_units FROM (
  SELECT "Test", "Unit", arg_min(file_year, (file_year, line_no)) AS fy, arg_min(line_no, (file_year, line_no)) AS ln
  FROM clean WHERE "Test" IS NOT NULL AND "Unit" IS NOT NULL GROUP BY 1, 2)
GROUP BY "Test" HAVING count(*) > 1"""

_STAGED_FLAGS = f"""
, flagged AS (
  SELECT *, CASE
    WHEN NOT ({S.keep_position('easting', 'northing')}) THEN 1
    WHEN NOT ({S.keep_type('type')}) THEN 2
    WHEN NOT ({S.keep_unit('unit')}) THEN 3
    WHEN NOT ({S.keep_test('test')}) THEN 4
    WHEN test IS NULL OR test NOT IN (SELECT determinand_definition FROM raw WHERE determinand_definition IS NOT NULL
                                      GROUP BY 1 HAVING count(*) >= {rules.DEFAULT_MIN_TEST_COUNT}) THEN 5
    WHEN {S.number('result_text')} IS NULL THEN 6
    ELSE 0 END AS removed_at
  FROM shaped
)"""

# Per chosen file: raw rows, rows passing the filters, removed, share kept.
FILE_RETENTION_SQL = _CLEAN + _STAGED_FLAGS + """
SELECT c.year, c.file_name, coalesce(f.raw_rows, 0) AS raw_rows, coalesce(f.clean_rows, 0) AS clean_rows,
  coalesce(f.raw_rows, 0) - coalesce(f.clean_rows, 0) AS removed,
  CASE WHEN coalesce(f.raw_rows, 0) > 0 THEN 100.0 * f.clean_rows / f.raw_rows ELSE 0.0 END AS pct_kept
FROM chosen c LEFT JOIN (SELECT source_file, count(*) AS raw_rows, count_if(removed_at = 0) AS clean_rows
                         FROM flagged GROUP BY 1) f ON c.file_name = f.source_file"""

# Rows removed by each stage of the full build.
FILTER_FUNNEL_SQL = _CLEAN + _STAGED_FLAGS + """
, per_stage AS (
  SELECT s.step, s.stage, CASE WHEN s.step < 7 THEN (SELECT count_if(removed_at = s.step) FROM flagged)
                          ELSE (SELECT count(*) FROM staged) - (SELECT count(*) FROM clean) END AS rows_removed
  FROM (VALUES (1, 'dummy_coordinates'), (2, 'excluded_or_unlisted_type'), (3, 'non_quantitative_unit'),
               (4, 'non_quantitative_test'), (5, 'rare_test'), (6, 'missing_result'), (7, 'duplicate')) s(step, stage))
SELECT step, stage, (SELECT count(*) FROM raw) - coalesce(sum(rows_removed) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_in,
  rows_removed,
  (SELECT count(*) FROM raw) - sum(rows_removed) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_out
FROM per_stage"""

# Totals of one full build.
RUN_AUDIT_SQL = _CLEAN + f"""
SELECT * FROM (VALUES
  ('raw_rows', (SELECT count(*) FROM raw)),
  ('rows_before_dedup', (SELECT count(*) FROM staged)),
  ('late_type_removals', (SELECT count_if(NOT ({S.keep_type('type')})) FROM staged)),
  ('late_null_results', (SELECT count_if(result IS NULL) FROM staged)),
  ('duplicates_removed', (SELECT count(*) FROM staged) - (SELECT count(*) FROM clean)),
  ('clean_rows', (SELECT count(*) FROM clean)),
  ('coordinate_pairs_converted', (SELECT count(*) FROM (SELECT DISTINCT "Easting", "Northing" FROM clean
                                  WHERE "Easting" IS NOT NULL AND "Northing" IS NOT NULL))),
  ('rows_with_coordinates', (SELECT count("Latitude") FROM clean))) AS t(metric, value)"""

# One-row summary of a full-mode run.
RUN_RESULT_SUMMARY_SQL = _CLEAN + f""", o AS ({_OVERVIEW_SQL})
SELECT total_rows AS final_rows, (SELECT count(*) FROM raw) AS total_raw_rows,
  (SELECT count(*) FROM staged) - total_rows AS duplicates_removed, unique_sampling_points, unique_tests,
  unique_types, unique_units, date_min, date_max, outliers_flagged, rows_with_coordinates AS records_with_coordinates
FROM o"""

# Raw unit spellings of rows passing every filter, with their standard unit and factor.
RAW_UNIT_SPELLINGS_SQL = _CLEAN + _STAGED_FLAGS + f"""
SELECT unit AS raw_unit, {S.converted_unit(S.spelled_unit('unit'))} AS unit_std,
  {S.factor(S.spelled_unit('unit'))} AS factor, count(*) AS rows
FROM flagged WHERE removed_at = 0 AND unit IS NOT NULL GROUP BY unit"""
