"""Run a whole build and write its clean table and every report, each behind its switch.

The clean table is written first, once, as zstd Parquet (public columns plus the grid reference),
and exported as CSV from that copy. All reports then read the written table, not the build's plan,
so the expensive cleaning runs once and every report's lineage starts at durable storage: a lost
executor recomputes from the written table, never from the raw archive. Outputs are folders named
`<table>_<mode>` in the run's own folder under `output_dir`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning as C
from tidewater.operators import quality as Q
from tidewater.operators import statistics as ST
from tidewater.plans.build import STAGES, BuildOptions, CleanBuild


@dataclass(frozen=True)
class ReportSwitches:
    """Which outputs to write: clean table formats, statistics, QA tables and the audit log tables.

    The Parquet clean table is always written because every report reads it; `write_parquet` only
    decides whether it is listed as an output.
    """

    write_csv: bool = True
    write_parquet: bool = True
    generate_stats: bool = True
    generate_qa_report: bool = True
    save_log: bool = True


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.option("compression", "zstd").parquet(path)


def _sorted_report(name: str, df: DataFrame) -> DataFrame:
    """Order a small report for reading: by its keys, seasons in calendar order, unit lists by size."""
    if name == "seasonal_stats":
        return ST.sort_seasonal(df)
    if name == "multi_unit_tests":
        return df.orderBy(F.desc("n_units"), "Test")
    if name.startswith("top_"):
        return df.orderBy(F.desc("rows"), df.columns[0])
    keys = {
        "test_statistics": ["Test", "Unit"], "type_test_stats": ["Type", "Test"], "rows_per_year": ["SourceYear"],
        "outlier_summary": ["Test", "Type"], "unit_consistency": ["Test"], "file_retention": ["year"],
        "filter_funnel": ["step"],
    }.get(name)
    return df.orderBy(*[F.col(f"`{k}`") for k in keys]) if keys else df


def write_report_set(
    build: CleanBuild, output_dir: str, switches: ReportSwitches | None = None
) -> DataFrame:
    """Write the clean table and the enabled reports; return (table, path, rows) per written table.

    Every run has a folder of its own and counts once it is listed in `runs`, so a run that stops half-way
    leaves the set before it complete. `read_report` reads from the latest run. Earlier ones stay until their
    folders are deleted.

    Raises ValueError when no row survives the build.
    """
    sw = switches or ReportSwitches()
    spark = build.raw.sparkSession
    mode = build.options.mode
    out = output_dir.rstrip("/")

    run = uuid.uuid4().hex

    def path(name: str) -> str:
        return f"{out}/{run}/{name}_{mode}"

    # Deduplication keeps a row of every key, so the rows before it tell whether any will be left.
    if build.staged.isEmpty():
        raise ValueError("no row survived the cleaning filters; check the input files and mode")

    # The clean table is written once, as Parquet with the grid reference kept beside latitude and
    # longitude; every report and the CSV export read that copy.
    clean_path = path("clean")
    public_columns = build.clean.columns
    _write_parquet(build.clean_with_grid.select(*[F.col(f"`{c}`") for c in public_columns], "Easting", "Northing"),
                   clean_path)
    with_grid = spark.read.parquet(clean_path)
    public = with_grid.select(*[F.col(f"`{c}`") for c in public_columns])
    written: list[tuple[str, str]] = [("clean", clean_path)] if sw.write_parquet else []
    if sw.write_csv:
        (
            public.write
            .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
            .csv(path("clean_csv"))
        )
        written.append(("clean_csv", path("clean_csv")))

    def once(name: str, df: DataFrame) -> DataFrame:
        """A table that several reports start from, written and read back."""
        _write_parquet(df, path(name))
        written.append((name, path(name)))
        return spark.read.parquet(path(name))

    figures = once("overview", Q.overview(public)) if sw.generate_stats or sw.generate_qa_report or sw.save_log else None
    reports: dict[str, DataFrame] = {}
    if sw.generate_stats:
        results = once("result_counts", ST.result_counts(public))
        reports.update(
            test_statistics=ST.test_statistics(results),
            type_test_stats=ST.type_test_stats(results),
            seasonal_stats=ST.seasonal_stats(results),
            coverage=Q.coverage(public, mode, figures),
            rows_per_year=ST.rows_per_year(public),
            multi_unit_tests=ST.multi_unit_tests(public),
        )
        if build.options.flag_outliers:
            reports["outlier_summary"] = ST.outlier_summary(public)
    if sw.generate_qa_report:
        reports.update(
            qa_overview=Q.qa_overview(public, figures),
            qa_checks=Q.qa_checks(public),
            top_types=Q.top_types(public),
            top_tests=Q.top_tests(public),
            top_units=Q.top_units(public),
            unit_consistency=Q.unit_consistency(public),
        )
    if sw.save_log:
        # One pass over the raw rows gives every row count of the accounting tables.
        counts = once("stage_counts", build.stage_counts)
        reports.update(
            rare_test_summary=Q.rare_test_summary(C.test_frequencies(build.raw), build.options.min_test_count),
            file_retention=Q.file_retention(counts, build.choice),
            filter_funnel=Q.filter_funnel(counts, with_grid, STAGES),
            run_audit=Q.run_audit(counts, with_grid, len(STAGES)),
            run_result_summary=Q.run_result_summary(counts, public, len(STAGES), figures),
        )
    for name, df in reports.items():
        _write_parquet(_sorted_report(name, df), path(name))
        written.append((name, path(name)))

    done = spark.createDataFrame([(mode, run)], "mode string, folder string").withColumn("written_at", F.current_timestamp())
    done.coalesce(1).write.mode("append").parquet(f"{out}/runs")

    listing = spark.createDataFrame(written, "table string, path string")
    counts = [spark.read.parquet(p).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
              for t, p in written if t != "clean_csv"]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return listing.join(rows, "table", "left")


def read_report(spark: SparkSession, output_dir: str, name: str, mode: str = "full") -> DataFrame:
    """A table of the latest complete run of a mode."""
    out = output_dir.rstrip("/")
    last = spark.read.parquet(f"{out}/runs").where(F.col("mode") == mode).orderBy(F.desc("written_at")).first()
    return spark.read.parquet(f"{out}/{last.folder}/{name}_{mode}")


def run_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    options: BuildOptions | None = None,
    switches: ReportSwitches | None = None,
    csv_folder: bool = False,
) -> DataFrame:
    """Build from `data_dir` and write everything under `output_dir`.

    `data_dir` holds the archive tables, or with `csv_folder` the yearly CSV files themselves.
    """
    build = (CleanBuild.from_csv_folder if csv_folder else CleanBuild.from_folder)(
        spark, data_dir, options
    )
    return write_report_set(build, output_dir, switches)
