"""The latest result of every site, material type and test, kept up to date while archive rows arrive.

The state holds one row per site, type, test and file, whatever the number of samples. Rows may arrive in any
order. Which file stands for a year is decided when the results are read, as a later file may take its place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions import parsing as P
from tidewater.operators import cleaning as C
from tidewater.plans import build_sql as S
from tidewater.sources.archive import chosen_files, chosen_rows

KEY = ["sampling_point", "Type", "Test"]


def latest_per_file(measurements: DataFrame) -> DataFrame:
    """Per site, type, test and file: the valid row with the latest date; of several, the first line."""
    keep = (
        C.is_real_position(P.parse_number("easting"), P.parse_number("northing")) & C.is_water_type("material_type")
        & C.is_quantitative_unit("determinand_unit") & C.is_quantitative_test("determinand_definition") & C.has_result("result")
    )
    rows = measurements.where(keep).select(
        F.col("sampling_point_label").alias("sampling_point"), F.col("material_type").alias("Type"),
        F.col("determinand_definition").alias("Test"), F.col("determinand_unit").alias("Unit"),
        F.col("result").alias("result_text"), P.parse_sample_time("sample_date_time").alias("Date"),
        "source_file", (-F.col("line_no")).alias("before"),
    )
    found = C.standardise(rows).where("sampling_point is not null and Test is not null and Date is not null")
    return found.groupBy(*KEY, "source_file").agg(F.max(F.struct("Date", "before", "result", "Unit")).alias("latest"))


def current_latest_results(
    spark: SparkSession, output_dir: str, archive_files: DataFrame, years: Iterable[int] = rules.DEFAULT_YEARS
) -> DataFrame:
    """The latest result per site, type and test over the files chosen from today's listing."""
    per_file = chosen_rows(spark.read.parquet(output_dir), chosen_files(archive_files, years))
    order = F.struct("latest.Date", -F.col("file_year"), "latest.before", "latest.result", "latest.Unit", "source_file")
    best = per_file.groupBy(*KEY).agg(F.max(order).alias("best"))
    return best.select(*KEY, "best.Date", "best.result", "best.Unit", "best.source_file", (-F.col("best.before")).alias("line_no"))


# ---------------------------------------------------------------- reference SQL

# The latest valid row per site, type and test of the chosen files.
STREAM_LATEST_RESULTS_SQL = "WITH " + S.chosen_ctes() + f""", v AS (
  SELECT *, {S.timestamp('sample_date_time')} AS d, {S.spelled_unit('determinand_unit')} AS u0, {S.number('result')} AS v0 FROM raw
  WHERE {S.keep_position(S.number('easting'), S.number('northing'))} AND {S.keep_type('material_type')}
    AND {S.keep_unit('determinand_unit')} AND {S.keep_test('determinand_definition')})
SELECT sampling_point_label AS sampling_point, material_type AS "Type", {S.test_alias('determinand_definition')} AS "Test",
  d AS "Date", {S.converted_result('u0', 'v0')} AS result, {S.converted_unit('u0')} AS "Unit", source_file, line_no
FROM v WHERE d IS NOT NULL AND v0 IS NOT NULL AND sampling_point_label IS NOT NULL AND determinand_definition IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sampling_point_label, material_type, {S.test_alias('determinand_definition')}
  ORDER BY d DESC, file_year, line_no) = 1"""
