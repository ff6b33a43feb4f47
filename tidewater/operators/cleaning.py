"""Row operators of the cleaning build: shaping, filters, unit conversion, flags and deduplication.

Every filter is a null-safe predicate (`coalesce(..., false)` before negation), so a missing unit,
test or coordinate never removes a row by accident, and every operator is a narrow transformation
except the test-frequency count (a partially aggregated count per test) and the deduplication
(one hash exchange on the measurement key).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions import parsing as P
from tidewater.functions import units as U

PROVENANCE = ("source_file", "line_no", "file_year")

# Raw columns a build cannot do without; grid coordinates are optional (null position when absent).
REQUIRED_COLUMNS = (
    "sampling_point_label", "sample_date_time", "material_type", "determinand_definition", "determinand_unit",
    "result", "source_file", "line_no",
)


def shape_rows(raw: DataFrame) -> DataFrame:
    """Keep the build's columns under their public names and parse coordinates and sample time.

    Adds `Season` and `SourceYear` (the sample's year, else the file's). The raw result stays text
    in `result_text` until the unit rules run. Columns the build neither keeps nor drops (such as
    `sampling_point_region`) pass through after the known ones. Raises ValueError when a required
    column is missing; missing coordinates give null positions.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"measurement rows lack required columns: {', '.join(missing)}")
    for c in ("easting", "northing"):
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    known = set(rules.KEPT_COLUMNS) | set(rules.DROPPED_COLUMNS) | set(PROVENANCE)
    extra = [c for c in raw.columns if c not in known]
    shaped = raw.select(
        *[c for c in PROVENANCE if c in raw.columns],
        F.col("sampling_point_label").alias("Sampling Point"),
        P.parse_sample_time("sample_date_time").alias("Date"),
        F.col("material_type").alias("Type"),
        F.col("determinand_definition").alias("Test"),
        F.col("determinand_unit").alias("Unit"),
        F.col("result").alias("result_text"),
        P.parse_number("easting").alias("Easting"),
        P.parse_number("northing").alias("Northing"),
        *extra,
    )
    year_hint = F.col("file_year") if "file_year" in raw.columns else P.file_name_year("source_file")
    return shaped.withColumns({"Season": P.season("Date"), "SourceYear": P.source_year("Date", year_hint)})


# ---------------------------------------------------------------- predicates (True = keep)

def is_real_position(easting: Column | str = "Easting", northing: Column | str = "Northing") -> Column:
    """False only for the placeholder grid reference (easting 500000, northing 1 to 8)."""
    e, n = P.as_column(easting), P.as_column(northing)
    dummy = (e == F.lit(rules.DUMMY_EASTING)) & n.isin(*rules.DUMMY_NORTHINGS)
    return ~F.coalesce(dummy, F.lit(False))


def type_exclusion_regex(patterns: tuple[str, ...] = rules.EXCLUDED_TYPE_PATTERNS) -> str:
    return "(?i)(?:" + "|".join(patterns) + ")"


def is_water_type(
    type_col: Column | str = "Type",
    water_types: tuple[str, ...] = rules.WATER_TYPES,
    excluded_patterns: tuple[str, ...] = rules.EXCLUDED_TYPE_PATTERNS,
) -> Column:
    """A listed water type (exact text) that matches no excluded non-water pattern; null is False.

    A kept type must equal a listed type, so the exclusion patterns are tested once per listed
    type when the plan is built, and each row needs only a set lookup.
    """
    pattern = re.compile(type_exclusion_regex(excluded_patterns))
    allowed = [w for w in water_types if not pattern.search(w)]
    return F.coalesce(P.as_column(type_col).isin(*allowed), F.lit(False))


def is_quantitative_unit(unit: Column | str = "Unit", units: tuple[str, ...] = rules.NON_QUANTITATIVE_UNITS) -> Column:
    """False when the stripped, lower-cased unit marks a non-numeric observation; null is True."""
    u = F.lower(P.strip_space(unit))
    return ~F.coalesce(u.isin(*units), F.lit(False))


def is_quantitative_test(
    test: Column | str = "Test", fragments: tuple[str, ...] = rules.NON_QUANTITATIVE_TEST_FRAGMENTS
) -> Column:
    """False when the test name contains a non-numeric fragment (literal, any case); null is True."""
    t = F.lower(P.as_column(test))
    hit = None
    for frag in fragments:
        c = t.contains(frag.lower())
        hit = c if hit is None else hit | c
    return ~F.coalesce(hit, F.lit(False))


def is_panel_test(test: Column | str = "Test", panel: tuple[str, ...] = rules.ELECTROCHEMISTRY_PANEL) -> Column:
    """True when the raw test name is one of the fixed panel names; null is False."""
    return F.coalesce(P.as_column(test).isin(*panel), F.lit(False))


# ---------------------------------------------------------------- transforms

def standardise(df: DataFrame, result_col: str = "result_text") -> DataFrame:
    """Parse the result, respell the unit, apply test aliases and convert to baseline units.

    The new unit and the new result are both derived from the respelled unit before conversion.
    Drops `result_col` and adds `result` (double, null when unparseable).
    """
    staged = df.withColumns({"_unit": U.unit_spelling("Unit"), "_value": P.parse_number(result_col)})
    return staged.withColumns(
        {
            "Test": U.test_alias("Test"),
            "Unit": U.converted_unit("_unit"),
            "result": U.converted_result("_unit", "_value"),
        }
    ).drop(result_col, "_unit", "_value")


def has_result(result_col: str = "result_text") -> Column:
    """True when the raw result parses as a number (unit conversion keeps null-ness)."""
    return P.parse_number(result_col).isNotNull()


def with_outlier_flag(df: DataFrame) -> DataFrame:
    """Add `outlier_flag`: the converted result lies strictly outside its test's plausible range."""
    return df.withColumn("outlier_flag", U.outlier_flag("Test", "result"))


def test_frequencies(raw: DataFrame, test_col: str = "determinand_definition") -> DataFrame:
    """Rows per non-null raw test text (Test, n), counted before any cleaning filter."""
    return (
        raw.where(F.col(test_col).isNotNull())
        .groupBy(F.col(test_col).alias("Test"))
        .agg(F.count("*").alias("n"))
    )


def frequent_tests(raw: DataFrame, min_test_count: int, test_col: str = "determinand_definition") -> DataFrame:
    """Raw test names with at least `min_test_count` rows (column Test)."""
    return test_frequencies(raw, test_col).where(F.col("n") >= F.lit(min_test_count)).select("Test")


def keep_frequent_tests(df: DataFrame, frequent: DataFrame, test_col: str = "Test") -> DataFrame:
    """Semi-join on the frequent test names; the name table is broadcast only if its size allows."""
    return df.join(frequent.withColumnRenamed("Test", test_col), test_col, "left_semi")


def keep_first_per_key(
    df: DataFrame,
    key: tuple[str, ...] = rules.DEDUP_KEY,
    order: tuple[str, ...] = ("file_year", "line_no"),
) -> DataFrame:
    """Keep the first row in read order for every key; null key parts compare equal.

    Planned as a hash exchange on the key with a per-partition top-1 before the exchange, so
    repeated rows are trimmed map-side.
    """
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*[F.col(o) for o in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
