"""Jobs over a data folder: each takes (spark, data_dir) and returns a lazy DataFrame.

The folder holds the archive tables `measurements` (one row per CSV data line), `archive_files`
(the file listing) and `file_records` (raw record bytes of some files). Every job reads those
tables whole and leaves execution to Spark; the only driver-side data is the list of chosen files
(at most one per requested year).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions import parsing as P
from tidewater.functions.geo import with_wgs84
from tidewater.operators import approximate as AP
from tidewater.operators import cleaning as C
from tidewater.operators import detection_limits as DL
from tidewater.operators import exploration as X
from tidewater.operators import models as M
from tidewater.operators import quality as Q
from tidewater.operators import spatial as G
from tidewater.operators import statistics as ST
from tidewater.operators import trends as TR
from tidewater.operators.correlations import test_correlations as correlate_tests
from tidewater.operators.slash_dates import slash_date_recovery as recover_slash_dates
from tidewater.operators.unread_files import year_file_differences as compare_year_files
from tidewater.operators.conversions import conversion_usage
from tidewater.plans import build_sql as S
from tidewater.plans.build import STAGES, BuildOptions, CleanBuild, full_build
from tidewater.plans.update import create_clean_table, read_clean_table, update_clean_table
from tidewater.session import checkpoint_root
from tidewater.sources import archive as A
from tidewater.sources import records as R
from tidewater.streaming.batches import run_aggregate_stream
from tidewater.streaming.latest_results import current_latest_results, latest_per_file
from tidewater.streaming.running_counts import current_counts, run_test_count_stream


def _measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_table(spark, data_dir, "measurements")


# ---------------------------------------------------------------- archive and reading

def year_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file chosen for each year 2000-2025; fails when no year has a file."""
    files = A.read_table(spark, data_dir, "archive_files")
    A.chosen_files(files)
    return A.year_file_selection(files)


def read_order_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """File year and global read position of every row of the chosen files."""
    return A.read_order_provenance(_measurements(spark, data_dir), A.read_table(spark, data_dir, "archive_files"))


# ---------------------------------------------------------------- row operators on the raw table

def drop_dummy_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after removing the placeholder grid reference (source_file, line_no)."""
    m = _measurements(spark, data_dir)
    return m.where(C.is_real_position(P.parse_number("easting"), P.parse_number("northing"))).select(
        "source_file", "line_no"
    )


def water_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose material type is a listed water type matching no excluded pattern."""
    m = _measurements(spark, data_dir)
    return m.where(C.is_water_type("material_type")).select("source_file", "line_no", F.col("material_type").alias("Type"))


def non_quantitative_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after removing non-numeric units and tests."""
    m = _measurements(spark, data_dir)
    keep = C.is_quantitative_unit("determinand_unit") & C.is_quantitative_test("determinand_definition")
    return m.where(keep).select("source_file", "line_no")


def electrochemistry_panel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose raw test is one of the electrochemistry panel tests."""
    m = _measurements(spark, data_dir)
    return m.where(C.is_panel_test("determinand_definition")).select(
        "source_file", "line_no", F.col("determinand_definition").alias("Test")
    )


def parse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric result and that value."""
    m = _measurements(spark, data_dir)
    return m.select("source_file", "line_no", P.parse_number("result").alias("value")).where(F.col("value").isNotNull())


def parse_sample_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's parsed sample time, season and source year."""
    m = _measurements(spark, data_dir)
    date = P.parse_sample_time("sample_date_time")
    return m.select("source_file", "line_no", date.alias("Date")).select(
        "source_file", "line_no", "Date", P.season("Date").alias("Season"),
        P.source_year("Date", P.file_name_year("source_file")).alias("SourceYear"),
    )


def _standardised_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _measurements(spark, data_dir).select(
        "source_file", "line_no", F.col("determinand_definition").alias("Test"),
        F.col("determinand_unit").alias("Unit"), F.col("result").alias("result_text"),
    )
    return C.standardise(m.where(C.has_result()))


def standardise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric result, with standard test name, unit and converted result."""
    return _standardised_raw(spark, data_dir).select("source_file", "line_no", "Test", "Unit", "result")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier flag of every standardised row."""
    return C.with_outlier_flag(_standardised_raw(spark, data_dir)).select("source_file", "line_no", "outlier_flag")


# ---------------------------------------------------------------- test frequencies

def test_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per non-null test over the chosen files."""
    return C.test_frequencies(full_build(spark, data_dir).raw)


def rare_test_summary(spark: SparkSession, data_dir: str, min_test_count: int = rules.DEFAULT_MIN_TEST_COUNT) -> DataFrame:
    """Distinct tests found, kept and dropped by the frequency threshold."""
    return Q.rare_test_summary(C.test_frequencies(full_build(spark, data_dir).raw), min_test_count)


def frequent_test_rows(spark: SparkSession, data_dir: str, min_test_count: int = rules.DEFAULT_MIN_TEST_COUNT) -> DataFrame:
    """Rows of the chosen files whose test has at least the threshold number of raw rows."""
    b = full_build(spark, data_dir, min_test_count=min_test_count)
    rows = b.raw.select("source_file", "line_no", F.col("determinand_definition").alias("Test"))
    if min_test_count <= 0:
        return rows
    return C.keep_frequent_tests(rows, b.frequent)


# ---------------------------------------------------------------- the build and its reports

def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of a full-mode build."""
    return full_build(spark, data_dir).clean


def clean_electrochemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of an electrochemistry-mode build."""
    return CleanBuild.from_folder(spark, data_dir, BuildOptions(mode="electrochemistry")).clean


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning stage, in build order."""
    b = full_build(spark, data_dir)
    return Q.filter_funnel(b.stage_counts, b.clean_with_grid, STAGES)


def file_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen file: raw rows, rows surviving the filters, removed and share kept."""
    b = full_build(spark, data_dir)
    return Q.file_retention(b.stage_counts, b.choice)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a full build as metric and value pairs."""
    b = full_build(spark, data_dir)
    return Q.run_audit(b.stage_counts, b.clean_with_grid, len(STAGES))


def run_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality summary of a full build."""
    b = full_build(spark, data_dir)
    return Q.run_result_summary(b.stage_counts, b.clean, len(STAGES))


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grid pairs of the clean rows."""
    d = full_build(spark, data_dir).clean_with_grid
    return d.where(F.col("Easting").isNotNull() & F.col("Northing").isNotNull()).select("Easting", "Northing").distinct()


def grid_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct grid pair with its WGS-84 latitude and longitude."""
    return with_wgs84(distinct_coordinates(spark, data_dir))


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(full_build(spark, data_dir).clean)

    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


test_statistics = _report(ST.test_statistics)
type_test_stats = _report(ST.type_test_stats)
seasonal_stats = _report(ST.seasonal_stats)
monthly_test_series = _report(ST.monthly_test_series)
rows_per_year = _report(ST.rows_per_year)
outlier_summary = _report(ST.outlier_summary)
multi_unit_tests = _report(ST.multi_unit_tests)
type_mix_per_year = _report(ST.type_mix_per_year)
top_types = _report(Q.top_types)
top_tests = _report(Q.top_tests)
top_units = _report(Q.top_units)
coverage = _report(Q.coverage)
qa_overview = _report(Q.qa_overview)
qa_checks = _report(Q.qa_checks)
unit_consistency = _report(Q.unit_consistency)


def raw_unit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw unit spelling of rows passing the filters, its standard unit, factor and rows."""
    return Q.raw_unit_spellings(full_build(spark, data_dir).removal_stages)


# ---------------------------------------------------------------- exploration

def cross_file_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement URIs that occur in more than one archive file."""
    return X.cross_file_measurements(_measurements(spark, data_dir))


def late_filed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under a year other than their sample year, per (file year, sample year)."""
    return X.late_filed_rows(full_build(spark, data_dir).raw)


def site_coordinate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites reported at several grid positions."""
    return X.site_coordinate_changes(full_build(spark, data_dir).raw)


def label_variants_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose label is spelt in more than one way."""
    return X.label_variants_per_site(full_build(spark, data_dir).raw)


def year_file_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of yearly files that a build leaves unread, compared with the file chosen for their year."""
    return compare_year_files(_measurements(spark, data_dir), A.read_table(spark, data_dir, "archive_files"))


def slash_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample times written with slashes, read in the order of day and month that fits their file."""
    return recover_slash_dates(_measurements(spark, data_dir))


def test_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every two quantities measured in the same water samples."""
    return correlate_tests(full_build(spark, data_dir).clean)


def site_against_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's usual level of every quantity beside that of the sites within ten kilometres."""
    return G.site_against_neighbours(full_build(spark, data_dir).clean_with_grid)


def grid_square_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows, sites and tests per 10 km grid square."""
    return X.grid_square_summary(full_build(spark, data_dir).clean_with_grid)


def sites_within_radius(spark: SparkSession, data_dir: str, radius_m: float = 1000.0) -> DataFrame:
    """Pairs of clean-table sites within `radius_m` metres of each other."""
    return G.sites_within_radius(G.site_positions(full_build(spark, data_dir).clean_with_grid), radius_m)


# ---------------------------------------------------------------- raw records

def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: records, records that are not valid UTF-8, chosen charset."""
    return R.encoding_audit(A.read_table(spark, data_dir, "file_records"))


def record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV records parsed into named text fields by each file's header."""
    return R.record_parse(A.read_table(spark, data_dir, "file_records"))


# ---------------------------------------------------------------- approximate and streaming

def approx_distinct_sites_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sites per sample year of the clean table (about 1% error)."""
    return AP.approx_distinct_sites_per_year(full_build(spark, data_dir).clean)


def approx_test_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, median and p90 per (Test, Unit) with exact row counts."""
    return AP.approx_test_quantiles(full_build(spark, data_dir).clean)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed as duplicates whose value or unit differs from the kept row's."""
    return Q.duplicate_conflicts(full_build(spark, data_dir).staged)


def _clean_with(spark: SparkSession, data_dir: str, **carried: str) -> DataFrame:
    """The clean table of a full build with raw columns carried along, each under the name given."""
    m = _measurements(spark, data_dir).withColumns({name: F.col(raw) for name, raw in carried.items()})
    return CleanBuild(m, A.read_table(spark, data_dir, "archive_files")).clean


def conversion_catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows converted by each unit rule, with their value range before and after."""
    return conversion_usage(_clean_with(spark, data_dir, reported_unit="determinand_unit", reported_result="result"))


def detection_limit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles per test and unit that treat results below the detection limit as such."""
    return DL.detection_limit_statistics(_clean_with(spark, data_dir, reported_qualifier="result_qualifier"))


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each measured quantity rises or falls over the years at every site."""
    return TR.site_trends(full_build(spark, data_dir).clean)


def clean_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table built from the files up to 2023, then updated with those of 2024 and of 2025."""
    path = f"{checkpoint_root(spark)}/clean-table-{uuid.uuid4().hex}"
    archive = _measurements(spark, data_dir), A.read_table(spark, data_dir, "archive_files")
    create_clean_table(*archive, path, range(2000, 2024))
    for year in (2024, 2025):
        update_clean_table(*archive, path, [year])
    return read_clean_table(spark, path).select(
        "source_file", "line_no", "file_year", F.col("Sampling Point").alias("sampling_point"), "Type", "Date", "Test",
        "result", "Unit", "Season", "SourceYear", "outlier_flag", "sampling_point_region", "Latitude", "Longitude", "added_in",
    )


def stream_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per test counted by a restartable stream over the archive's measurement rows.

    Stream progress and output live under the session's shared checkpoint folder, in a subfolder
    keyed by the data folder, so running it again continues instead of recounting.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/stream_test_counts/{key}"
    run_test_count_stream(spark, A.table_pattern(data_dir, "measurements"), f"{base}/checkpoint", f"{base}/counts")
    return current_counts(spark, f"{base}/counts", A.read_table(spark, data_dir, "archive_files"))


def stream_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest result per site, type and test, kept by a restartable stream over the archive's rows."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/stream_latest_results/{key}"
    run_aggregate_stream(
        spark, A.table_pattern(data_dir, "measurements"), latest_per_file, f"{base}/checkpoint", f"{base}/latest"
    )
    return current_latest_results(spark, f"{base}/latest", A.read_table(spark, data_dir, "archive_files"))


# ---------------------------------------------------------------- models

def site_position_clustering(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Regional clusters of clean-table sites by grid position (k-means)."""
    return M.site_position_clustering(G.site_positions(full_build(spark, data_dir).clean_with_grid), k)


def result_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row scored against its site, test, unit and season baseline."""
    return M.result_anomaly_scores(full_build(spark, data_dir).clean)


def missing_unit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted units for rows that pass the filters without a unit."""
    return M.missing_unit_inference(full_build(spark, data_dir).removal_stages)


def monthly_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year monthly mean forecasts per site, test and unit."""
    return M.monthly_mean_forecast(full_build(spark, data_dir).clean)


# ---------------------------------------------------------------- whole run

def write_report_set(spark: SparkSession, data_dir: str, mode: str = "full") -> DataFrame:
    """Run a build and write the clean table and all reports; returns the written tables and rows.

    Output goes under the session's shared checkpoint folder, in a subfolder keyed by the data
    folder, replacing the previous run's output.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    from tidewater.plans.report_set import run_build

    return run_build(spark, data_dir, f"{checkpoint_root(spark)}/report_set/{key}", BuildOptions(mode=mode))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RAW = "WITH " + S.chosen_ctes()

# The file chosen per year.
YEAR_FILE_SELECTION_SQL = _RAW + " SELECT year, file_name FROM chosen"

# File year and dense global read rank of every chosen row.
READ_ORDER_PROVENANCE_SQL = _RAW + """ SELECT source_file, line_no, file_year,
  row_number() OVER (ORDER BY file_year, line_no) AS read_rank FROM raw"""

# Rows kept after removing the placeholder grid reference.
DROP_DUMMY_COORDINATES_SQL = (
    f"SELECT source_file, line_no FROM measurements WHERE {S.keep_position(S.number('easting'), S.number('northing'))}"
)

# Rows of listed water types.
WATER_TYPE_FILTER_SQL = (
    f'SELECT source_file, line_no, material_type AS "Type" FROM measurements WHERE {S.keep_type("material_type")}'
)

# Rows without non-numeric units or tests.
NON_QUANTITATIVE_FILTER_SQL = (
    "SELECT source_file, line_no FROM measurements "
    f"WHERE {S.keep_unit('determinand_unit')} AND {S.keep_test('determinand_definition')}"
)

# Rows of panel tests.
ELECTROCHEMISTRY_PANEL_FILTER_SQL = (
    'SELECT source_file, line_no, determinand_definition AS "Test" FROM measurements '
    f"WHERE determinand_definition IN {S.in_list(rules.ELECTROCHEMISTRY_PANEL)}"
)

# Numeric results.
PARSE_RESULTS_SQL = (
    f"SELECT source_file, line_no, {S.number('result')} AS value FROM measurements WHERE {S.number('result')} IS NOT NULL"
)

# Parsed sample times with season and source year.
PARSE_SAMPLE_DATES_SQL = f"""SELECT source_file, line_no, d AS "Date", {S.season('d')} AS "Season",
  CAST(coalesce(year(d), TRY_CAST(regexp_extract(source_file, '^([0-9]{{4}})', 1) AS INTEGER)) AS BIGINT) AS "SourceYear"
FROM (SELECT *, {S.timestamp('sample_date_time')} AS d FROM measurements)"""

_STD = f"""(SELECT source_file, line_no, {S.test_alias('determinand_definition')} AS "Test",
  {S.converted_unit('u0')} AS "Unit", {S.converted_result('u0', 'v0')} AS result
  FROM (SELECT *, {S.spelled_unit('determinand_unit')} AS u0, {S.number('result')} AS v0 FROM measurements)
  WHERE v0 IS NOT NULL)"""

# Standardised test, unit and result of rows with a numeric result.
STANDARDISE_UNITS_SQL = f"SELECT * FROM {_STD}"

# Outlier flag of every standardised row.
FLAG_OUTLIERS_SQL = f"""SELECT source_file, line_no, {S.outlier('"Test"', 'result')} AS outlier_flag FROM {_STD}"""

# Raw rows per test over the chosen files (also the final state of the counting stream).
TEST_FREQUENCIES_SQL = _RAW + """ SELECT determinand_definition AS "Test", count(*) AS n FROM raw
  WHERE determinand_definition IS NOT NULL GROUP BY 1"""

# Tests found, kept and dropped at the default threshold.
RARE_TEST_SUMMARY_SQL = _RAW + f""" SELECT count(*) AS tests_found,
  count_if(n >= {rules.DEFAULT_MIN_TEST_COUNT}) AS tests_kept, count_if(n < {rules.DEFAULT_MIN_TEST_COUNT}) AS tests_dropped
FROM (SELECT determinand_definition, count(*) AS n FROM raw WHERE determinand_definition IS NOT NULL GROUP BY 1)"""

# Chosen rows of frequent tests.
FREQUENT_TEST_ROWS_SQL = _RAW + f""" SELECT source_file, line_no, determinand_definition AS "Test" FROM raw
WHERE determinand_definition IN (SELECT determinand_definition FROM raw WHERE determinand_definition IS NOT NULL
  GROUP BY 1 HAVING count(*) >= {rules.DEFAULT_MIN_TEST_COUNT})"""

# The clean tables of both modes.
CLEAN_FULL_SQL = S.CLEAN_FULL_SQL
CLEAN_ELECTROCHEMISTRY_SQL = S.CLEAN_ELECTROCHEMISTRY_SQL

# Distinct grid pairs of the clean full-mode rows, and their conversion.
DISTINCT_COORDINATES_SQL = S.clean_ctes() + """SELECT DISTINCT "Easting", "Northing" FROM clean
  WHERE "Easting" IS NOT NULL AND "Northing" IS NOT NULL"""
GRID_TO_WGS84_SQL = S.clean_ctes() + """SELECT DISTINCT "Easting", "Northing", "Latitude", "Longitude" FROM clean
  WHERE "Easting" IS NOT NULL AND "Northing" IS NOT NULL"""
STREAM_TEST_COUNTS_SQL = TEST_FREQUENCIES_SQL
