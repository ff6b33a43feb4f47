"""Raw row counts per archive file and test, maintained while archive rows arrive as a stream.

The archive's Parquet folder is read with Structured Streaming, which keeps a running count per file and
test in the state store. Progress and state live in a checkpoint folder, and each micro-batch's updated
counts are written to a folder named by its batch id (overwritten if the batch is replayed), so a stopped
job restarts where it left off without counting a row twice. The current count is the value in the latest
batch that updated it. Which file stands for a year is decided when the counts are read: a file that
arrives later may take another one's place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.sources.archive import chosen_files
from tidewater.streaming.batches import run_aggregate_stream


def counts_per_file(measurements: DataFrame) -> DataFrame:
    """Rows per file and non-null test."""
    tests = measurements.where(F.col("determinand_definition").isNotNull())
    return tests.groupBy("source_file", F.col("determinand_definition").alias("Test")).agg(F.count("*").alias("n"))


def run_test_count_stream(
    spark: SparkSession,
    source: str,
    checkpoint_dir: str,
    output_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every measurement row available now, then stop; rerunning picks up only new files.

    `source`, a folder or a path pattern, is watched for Parquet files of measurement rows (only
    names matching `file_glob`, if given).
    """
    run_aggregate_stream(
        spark, source, counts_per_file, checkpoint_dir, output_dir, file_glob, max_files_per_trigger
    )


def current_counts(
    spark: SparkSession, output_dir: str, archive_files: DataFrame, years: Iterable[int] = rules.DEFAULT_YEARS
) -> DataFrame:
    """Current count per test (Test, n) over the files chosen from today's listing.

    Batch folders are discovered as the partition column `batch_id`.
    """
    names = [name for _, name in chosen_files(archive_files, years)]
    latest = spark.read.parquet(output_dir).groupBy("source_file", "Test").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.where(F.col("source_file").isin(names)).groupBy("Test").agg(F.sum("n").alias("n"))
