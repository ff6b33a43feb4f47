"""A stored clean table that takes in new yearly files without reading the old ones again.

The clean rows lie in parts, one from the first build and one from every update, each in buckets by duplicate
key. An update looks up the keys of its new rows in the parts, reading three narrow columns where they lie;
only the new rows are shuffled. Where a new row comes earlier in read order than the row kept for its key, it
takes that row's place, and the row it replaces goes to a list that readers leave out. Rows dropped as
duplicates never return, since a kept row only gives way to an earlier one.

Two more things are stored that later files can change: the raw row count of every test, and the rows of tests
still too rare to keep. When a new file lifts a test to the threshold, its waiting rows enter.

A version counts once it is listed in `versions`, so an interrupted update leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions.geo import with_wgs84
from tidewater.operators import cleaning as C
from tidewater.plans.build import BuildOptions, CleanBuild
from tidewater.session import compiled_in_parts
from tidewater.sources.archive import year_file_selection
from tidewater.sources.bucketed import bucketed_columns, write_in_buckets

#: A folder holds `counts` and `waiting` of its version, and what the version adds to the table: `part` and `replaced`.
VERSION = "version int, folders array<string>, years array<int>, min_test_count int, buckets int"
#: What is read of the parts to find the row kept for a key, and where a row stands in read order.
KEY_COLUMNS = {"duplicate_key": "string", "file_year": "int", "line_no": "bigint", "source_file": "string"}
PLACE = ("file_year", "line_no", "source_file")


def _latest(spark: SparkSession, path: str) -> Row:
    return spark.read.parquet(f"{path}/versions").orderBy(F.desc("version")).first()


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows of the latest version, each with `added_in`, the last year of the update that added it."""
    folders = _latest(spark, path).folders
    rows = spark.read.parquet(*[f"{path}/{f}/part" for f in folders])
    replaced = spark.read.parquet(*[f"{path}/{f}/replaced" for f in folders])
    return rows.join(replaced, ["source_file", "line_no"], "left_anti").drop("duplicate_key", "replaces")


def duplicate_key() -> Column:
    """One value for the columns that make rows duplicates, null being equal to null."""
    parts = [F.col(c).cast("string").alias(c) for c in rules.DEDUP_KEY]
    return F.md5(F.to_json(F.struct(*parts)).cast("binary"))


def kept_rows(new: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """(duplicate_key, kept): the place of the row that the parts keep for each key that a new row has too."""
    keys = new.select("duplicate_key")
    found = [keys.join(part, "duplicate_key").select("duplicate_key", F.struct(*PLACE).alias("kept")) for part in parts]
    return reduce(DataFrame.unionByName, found).groupBy("duplicate_key").agg(F.min("kept").alias("kept"))


def _write_version(
    spark: SparkSession, path: str, before: Row, years: list[int], counts: DataFrame, candidates: DataFrame
) -> None:
    """Write the version after `before` from all test counts and the rows that may enter."""
    folder, least = uuid.uuid4().hex, before.min_test_count
    own = f"{path}/{folder}"
    with compiled_in_parts(spark):
        candidates = candidates.checkpoint()  # cleaned once, read for the part, its keys and the waiting rows
    counts.write.parquet(f"{own}/counts")
    entering, waiting = candidates, candidates.limit(0)
    if least > 0:
        frequent = spark.read.parquet(f"{own}/counts").where(F.col("n") >= least).select(F.col("Test").alias("reported_test"))
        entering = candidates.join(frequent, "reported_test", "left_semi")
        waiting = candidates.where(F.col("reported_test").isNotNull()).join(frequent, "reported_test", "left_anti")
    waiting.write.parquet(f"{own}/waiting")
    new = C.keep_first_per_key(entering).withColumns({"added_in": F.lit(max(years)), "duplicate_key": duplicate_key()})
    with ExitStack() as stack:
        parts = [
            stack.enter_context(bucketed_columns(spark, f"{path}/{f}/part", KEY_COLUMNS, "duplicate_key", before.buckets))
            for f in before.folders
        ]
        if parts:
            new = new.join(kept_rows(new, parts), "duplicate_key", "left").withColumnRenamed("kept", "replaces")
            new = new.where(F.col("replaces").isNull() | (F.struct(*PLACE) < F.col("replaces")))
        else:
            new = new.withColumn("replaces", F.lit(None).cast("struct<file_year: int, line_no: bigint, source_file: string>"))
        write_in_buckets(new, f"{own}/part", "duplicate_key", before.buckets)
    replaced = spark.read.parquet(f"{own}/part").where(F.col("replaces").isNotNull())
    replaced.select("replaces.source_file", "replaces.line_no").write.parquet(f"{own}/replaced")
    version = (before.version + 1, [*before.folders, folder], sorted({*before.years, *years}), least, before.buckets)
    spark.createDataFrame([version], VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _new_rows(measurements: DataFrame, archive_files: DataFrame, years: list[int]) -> tuple[DataFrame, DataFrame]:
    """Rows of these years' files that pass every filter but the one for rare tests, and the test counts."""
    named = measurements.withColumn("reported_test", F.col("determinand_definition"))
    build = CleanBuild(named, archive_files, BuildOptions(years=tuple(years), min_test_count=0))
    return with_wgs84(build.staged).drop("Easting", "Northing"), C.test_frequencies(build.raw)


def _years_with_file(archive_files: DataFrame, years: Iterable[int]) -> list[int]:
    return sorted(r.year for r in year_file_selection(archive_files, years).collect())


def create_clean_table(
    measurements: DataFrame, archive_files: DataFrame, path: str, years: Iterable[int],
    min_test_count: int = rules.DEFAULT_MIN_TEST_COUNT, buckets: int | None = None,
) -> None:
    """Build the clean table of these years in the new folder `path`.

    The threshold for rare tests then holds for all updates. `buckets` should let a bucket of the whole table
    fit a task; it is the session's number of shuffle partitions unless given.
    """
    spark = measurements.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = _years_with_file(archive_files, years)
    rows, counts = _new_rows(measurements, archive_files, found)
    nothing = Row(version=-1, folders=[], years=[], min_test_count=min_test_count, buckets=buckets)
    _write_version(spark, path, nothing, found, counts, rows)


def update_clean_table(measurements: DataFrame, archive_files: DataFrame, path: str, years: Iterable[int]) -> None:
    """Take in the files of these years; years already taken in, or still without a file, change nothing."""
    spark = measurements.sparkSession
    latest = _latest(spark, path)
    asked = sorted(set(years) - set(latest.years))
    found = _years_with_file(archive_files, asked) if asked else []
    if not found:
        return
    last = f"{path}/{latest.folders[-1]}"
    rows, counts = _new_rows(measurements, archive_files, found)
    counts = spark.read.parquet(f"{last}/counts").unionByName(counts).groupBy("Test").agg(F.sum("n").alias("n"))
    _write_version(spark, path, latest, found, counts, spark.read.parquet(f"{last}/waiting").unionByName(rows))
