"""Read yearly CSV exports into tables of text columns like `measurements`.

Each file is read by its own header (files of different periods order their columns differently and spell
the result column `result` or `Result`), with standard quoting: fields in double quotes, doubled quotes and
line breaks inside. A file is read by several tasks, see `csv_records`. A file that is not valid UTF-8
anywhere is read as ISO-8859-1. Text a CSV reader takes for a missing value (empty, 'NA', 'NaN', ...) becomes
null; everything else stays as written, untrimmed. Columns that a file lacks are null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.sources.archive import chosen_files, listing_from_folder
from tidewater.sources.csv_records import CSV_OPTIONS, csv_records, field_at, with_fields

BOM_CHARS = "\ufeff"


def _column_name(header: str) -> str:
    header = header.lstrip(BOM_CHARS)
    known = rules.HEADER_TO_COLUMN.get(header)
    if known:
        return known
    return re.sub(r"[^0-9A-Za-z]+", "_", header).strip("_").lower() or "column"


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names that a file's header line stands for, in its order. Only that line is read."""
    return [_column_name(c) for c in spark.read.options(header=True, **CSV_OPTIONS).csv(path).columns]


def read_csv_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The data records of the named files as text columns, with `source_file` and `record_no`, from 1.

    The measurement columns come first, then those that only the files know.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in names}
    headers = {name: file_columns(spark, path) for name, path in paths.items()}
    extra = dict.fromkeys(c for columns in headers.values() for c in columns if c not in rules.MEASUREMENT_COLUMNS)
    wanted = [*rules.MEASUREMENT_COLUMNS, *extra]
    places = [(name, [columns.index(c) if c in columns else None for c in wanted]) for name, columns in headers.items()]
    records = csv_records(spark, list(paths.values())).where("record_no > 0")
    parsed = with_fields(records, "text", max(1, *map(len, headers.values())))
    rows = parsed.join(F.broadcast(spark.createDataFrame(places, "source_file string, _places array<int>")), "source_file")
    fields = [field_at(F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(wanted)]
    return rows.select("source_file", "record_no", *fields)


def read_csv_archive(
    spark: SparkSession, folder: str, years: Iterable[int] = rules.DEFAULT_YEARS
) -> tuple[DataFrame, DataFrame]:
    """(measurements, archive_files) for the chosen files of a folder of yearly CSV exports.

    `line_no` numbers a file's records, the header being 1. Raises FileNotFoundError when no file matches
    any requested year.
    """
    listing = listing_from_folder(spark, folder)
    rows = read_csv_files(spark, folder, [name for _, name in chosen_files(listing, years)])
    columns = [c for c in rows.columns if c not in ("source_file", "record_no")]
    return rows.select(*columns, "source_file", (F.col("record_no") + 1).alias("line_no")), listing


def import_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file of a folder as one table of text columns: source_file, record_no, measurement columns."""
    names = [r.file_name for r in listing_from_folder(spark, folder).collect() if r.file_name.endswith(".csv")]
    return read_csv_files(spark, folder, names)
