"""Archive exploration: re-issued measurements, late filings, site positions and labels, grid squares.

These look at the raw archive (or the clean table) for the irregularities that decide what the
build keeps: identifiers filed twice, samples filed under a later year, sites that move or are
spelt several ways. Lists per key are sets combined map-side, so their length is bounded by the
number of files or spellings, never by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import parsing as P
from tidewater.functions.parsing import is_finite
from tidewater.plans import build_sql as S


def cross_file_measurements(measurements: DataFrame) -> DataFrame:
    """Measurement URIs found in two or more files: n_files, sorted file list, total rows."""
    rows = measurements.where(F.col("measurement_uri").isNotNull())
    per_uri = rows.groupBy("measurement_uri").agg(
        F.array_sort(F.collect_set("source_file")).alias("_files"), F.count("*").alias("n_rows")
    )
    return per_uri.select(
        "measurement_uri", F.size("_files").cast("long").alias("n_files"),
        F.array_join("_files", ", ").alias("files"), "n_rows",
    ).where(F.col("n_files") >= 2)


def late_filed_rows(raw: DataFrame) -> DataFrame:
    """Rows whose parsed sample year differs from the year their file was chosen for."""
    dated = raw.select("file_year", F.year(P.parse_sample_time("sample_date_time")).alias("sample_year"))
    return (
        dated.where(F.col("sample_year").isNotNull() & (F.col("sample_year") != F.col("file_year")))
        .groupBy("file_year", "sample_year")
        .agg(F.count("*").alias("rows"))
    )


def site_coordinate_changes(raw: DataFrame) -> DataFrame:
    """Site codes reported at two or more grid positions, with the sample-time span of those rows."""
    rows = raw.select(
        F.col("sampling_point_notation").alias("notation"),
        P.parse_number("easting").alias("e"),
        P.parse_number("northing").alias("n"),
        P.parse_sample_time("sample_date_time").alias("d"),
    ).where(F.col("notation").isNotNull() & F.col("e").isNotNull() & F.col("n").isNotNull())
    per_position = rows.groupBy("notation", "e", "n").agg(F.min("d").alias("_first"), F.max("d").alias("_last"))
    per_site = per_position.groupBy("notation").agg(
        F.count("*").alias("n_positions"), F.min("_first").alias("first_date"), F.max("_last").alias("last_date")
    )
    return per_site.where(F.col("n_positions") >= 2)


def label_variants_per_site(raw: DataFrame) -> DataFrame:
    """Site codes with two or more distinct label spellings, listed sorted and joined with ' | '."""
    rows = raw.where(F.col("sampling_point_notation").isNotNull() & F.col("sampling_point_label").isNotNull())
    per_site = rows.groupBy(F.col("sampling_point_notation").alias("notation")).agg(
        F.array_sort(F.collect_set("sampling_point_label")).alias("_labels")
    )
    return per_site.select(
        "notation", F.size("_labels").cast("long").alias("n_labels"), F.array_join("_labels", " | ").alias("labels")
    ).where(F.col("n_labels") >= 2)


def grid_square_summary(clean_with_grid: DataFrame, square_m: float = 10000.0) -> DataFrame:
    """Rows, distinct sites and distinct tests per national-grid square (default 10 km).

    Rows without a position, or with an infinite one, lie in no square.
    """
    km = square_m / 1000.0
    rows = clean_with_grid.where(is_finite(F.col("Easting")) & is_finite(F.col("Northing"))).select(
        (F.floor(F.col("Easting") / F.lit(square_m)) * F.lit(int(km))).cast("long").alias("e_km"),
        (F.floor(F.col("Northing") / F.lit(square_m)) * F.lit(int(km))).cast("long").alias("n_km"),
        F.col("`Sampling Point`").alias("site"),
        F.col("Test").alias("test"),
    )
    return rows.groupBy("e_km", "n_km").agg(
        F.count("*").alias("rows"), F.count_distinct("site").alias("sites"), F.count_distinct("test").alias("tests")
    )


# ---------------------------------------------------------------- reference SQL

_RAW = "WITH " + S.chosen_ctes()

# Measurement URIs in several files.
CROSS_FILE_MEASUREMENTS_SQL = """SELECT measurement_uri, count(DISTINCT source_file) AS n_files,
  array_to_string(list_sort(list(DISTINCT source_file)), ', ') AS files, count(*) AS n_rows
FROM measurements WHERE measurement_uri IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source_file) >= 2"""

# Rows filed under a year other than their sample year.
LATE_FILED_ROWS_SQL = _RAW + f""" SELECT file_year, CAST(year(d) AS INTEGER) AS sample_year, count(*) AS rows
FROM (SELECT file_year, {S.timestamp('sample_date_time')} AS d FROM raw)
WHERE d IS NOT NULL AND year(d) <> file_year GROUP BY 1, 2"""

# Sites reported at several grid positions.
SITE_COORDINATE_CHANGES_SQL = _RAW + f""" SELECT notation, count(DISTINCT (e, n)) AS n_positions,
  min(d) AS first_date, max(d) AS last_date
FROM (SELECT sampling_point_notation AS notation, {S.number('easting')} AS e, {S.number('northing')} AS n,
             {S.timestamp('sample_date_time')} AS d FROM raw)
WHERE notation IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL
GROUP BY notation HAVING count(DISTINCT (e, n)) >= 2"""

# Sites with several label spellings.
LABEL_VARIANTS_PER_SITE_SQL = _RAW + """ SELECT sampling_point_notation AS notation,
  count(DISTINCT sampling_point_label) AS n_labels,
  array_to_string(list_sort(list(DISTINCT sampling_point_label)), ' | ') AS labels
FROM raw WHERE sampling_point_notation IS NOT NULL AND sampling_point_label IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT sampling_point_label) >= 2"""

# Volume per 10 km grid square of the clean full-mode rows.
GRID_SQUARE_SUMMARY_SQL = S.clean_ctes() + """SELECT CAST(floor("Easting" / 10000.0) * 10 AS BIGINT) AS e_km,
  CAST(floor("Northing" / 10000.0) * 10 AS BIGINT) AS n_km, count(*) AS rows,
  count(DISTINCT "Sampling Point") AS sites, count(DISTINCT "Test") AS tests
FROM clean WHERE "Easting" IS NOT NULL AND "Northing" IS NOT NULL GROUP BY 1, 2"""
