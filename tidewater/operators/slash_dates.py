"""Sample times written with slashes, such as 03/04/2009 09:30, which alone don't tell day from month.

All such values of a file settle its order together: the one in which more of them are real times. A file's
values are counted where they lie, so only one row per file is shuffled or sent to other tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLASH_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def has_slashes(time: Column) -> Column:
    """Whether a sample time has the slashed form; null counts as no."""
    return F.coalesce(time.contains("/") & time.rlike(SLASH_TIME), F.lit(False))


def read_slashes(time: Column, day_first: bool) -> Column:
    """The time in one of the two orders; null if there is no such time."""
    first, second, year, clock = (F.regexp_extract(time, SLASH_TIME, i) for i in range(1, 5))
    day, month = (first, second) if day_first else (second, first)
    iso = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit("T"), clock, F.lit(":00"))
    return F.when(year != "0000", iso.try_cast("timestamp_ntz"))


def file_orders(measurements: DataFrame) -> DataFrame:
    """Per file with slashed times (source_file), whether they have the day first; a tie counts as day first."""
    time = F.col("sample_date_time")
    return measurements.where(has_slashes(time)).groupBy("source_file").agg(
        (F.count(read_slashes(time, True)) >= F.count(read_slashes(time, False))).alias("day_first")
    )


def _in_file_order(time: Column) -> Column:
    return F.when(F.col("day_first"), read_slashes(time, True)).otherwise(read_slashes(time, False))


def slash_date_recovery(measurements: DataFrame) -> DataFrame:
    """One row per slashed sample time: the order of its file, and the time in that order (null if not real)."""
    time = F.col("sample_date_time")
    rows = measurements.where(has_slashes(time)).select("source_file", "line_no", "sample_date_time")
    # one row per file of the archive
    return rows.join(F.broadcast(file_orders(measurements)), "source_file").select(
        "source_file", "line_no", "day_first", _in_file_order(time).alias("Date")
    )


def with_slash_dates_read(measurements: DataFrame) -> DataFrame:
    """The same rows, with slashed sample times rewritten in the form that a build reads."""
    time = F.col("sample_date_time")
    rewritten = F.date_format(_in_file_order(time), "yyyy-MM-dd'T'HH:mm:ss")
    rows = measurements.join(F.broadcast(file_orders(measurements)), "source_file", "left")
    return rows.withColumn("sample_date_time", F.when(has_slashes(time), rewritten).otherwise(time)).select(measurements.columns)


# ---------------------------------------------------------------- reference SQL


def _sql_time(day: int, month: int) -> str:
    part = "regexp_extract(sample_date_time, '^([0-9]+)/([0-9]+)/([0-9]+) (.*)$', {})".format
    return (
        f"CASE WHEN {part(3)} <> '0000' AND {part(4)} < '24' THEN TRY_CAST({part(3)} || '-' || lpad({part(month)}, 2, '0') || '-' || "
        f"lpad({part(day)}, 2, '0') || ' ' || {part(4)} || ':00' AS TIMESTAMP) END"
    )


# Slashed sample times in the order of their file.
SLASH_DATE_RECOVERY_SQL = f"""WITH t AS (SELECT source_file, line_no, {_sql_time(1, 2)} AS dmy, {_sql_time(2, 1)} AS mdy
  FROM measurements WHERE regexp_full_match(sample_date_time, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')),
o AS (SELECT source_file, count(dmy) >= count(mdy) AS day_first FROM t GROUP BY 1)
SELECT source_file, line_no, day_first, CASE WHEN day_first THEN dmy ELSE mdy END AS "Date" FROM t JOIN o USING (source_file)"""
