"""Command line: build the clean table and reports from a folder of archive tables.

    python -m tidewater --data-dir DATA --output-dir OUT [--csv] [--mode full|electrochemistry]
        [--min-test-count 50] [--years 2000-2025] [--no-stats] [--no-qa] [--no-log]
        [--no-csv] [--no-parquet] [--master local[8]]
"""

from __future__ import annotations

import argparse

from tidewater.plans.build import BuildOptions
from tidewater.plans.report_set import ReportSwitches, run_build
from tidewater.session import build_session


def _years(text: str) -> tuple[int, ...]:
    lo, _, hi = text.partition("-")
    return tuple(range(int(lo), int(hi or lo) + 1))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    ap.add_argument("--data-dir", required=True, help="folder with measurements and archive_files tables")
    ap.add_argument("--csv", action="store_true", help="the data folder holds the yearly CSV files themselves")
    ap.add_argument("--output-dir", required=True, help="folder for the clean table and reports")
    ap.add_argument("--mode", default="full", choices=["full", "electrochemistry"])
    ap.add_argument("--min-test-count", type=int, default=50)
    ap.add_argument("--years", type=_years, default=tuple(range(2000, 2026)))
    ap.add_argument("--no-outlier-flag", action="store_true")
    ap.add_argument("--read-slash-dates", action="store_true", help="date samples written like 03/04/2009 09:30")
    ap.add_argument("--no-stats", action="store_true")
    ap.add_argument("--no-qa", action="store_true")
    ap.add_argument("--no-log", action="store_true")
    ap.add_argument("--no-csv", action="store_true")
    ap.add_argument("--no-parquet", action="store_true")
    ap.add_argument("--master", default=None, help="Spark master when not supplied by the platform")
    args = ap.parse_args(argv)

    spark = build_session(args.master)
    options = BuildOptions(args.mode, args.years, args.min_test_count, not args.no_outlier_flag, args.read_slash_dates)
    switches = ReportSwitches(not args.no_csv, not args.no_parquet, not args.no_stats, not args.no_qa, not args.no_log)
    result = run_build(spark, args.data_dir, args.output_dir, options, switches, csv_folder=args.csv)
    result.orderBy("table").show(100, truncate=False)


if __name__ == "__main__":
    main()
