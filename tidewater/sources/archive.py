"""The yearly archive: which file stands for which year, and the rows of the chosen files.

An archive holds at most one file per year in use. `year_file_selection` picks it from the file
listing (a small table of names, one row per file); `chosen_rows` then reads only those files'
rows, with the file name pushed into the scan as an IN filter, and tags every row with the year
its file was chosen for. The read order of the build is (file year, line number).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import rules


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern for the table `name` only, be it one file or a folder: streams take no path of a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def listing_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """File listing of an archive folder on any Hadoop file system: file_name, size_bytes, modified_at.

    Only file metadata is read (the binary-file source with the `content` column pruned).
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def year_file_selection(archive_files: DataFrame, years: Iterable[int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Choose at most one file per requested year (columns year int, file_name string).

    Candidates for year y are names starting with the four digits of y and ending in '.csv'
    (case-sensitive). '{y}.csv' wins when present, even if it holds only a header; otherwise the
    candidate first in code-point order. Years without candidates are absent.
    """
    year_list = sorted({int(y) for y in years})
    spark = archive_files.sparkSession
    wanted = spark.createDataFrame([(y,) for y in year_list], "year int")
    names = archive_files.select("file_name").where(F.col("file_name").endswith(".csv"))
    candidates = names.withColumn("_prefix", F.substring("file_name", 1, 4)).join(
        F.broadcast(wanted.withColumn("_prefix", F.col("year").cast("string"))), "_prefix"
    )
    ranked = candidates.groupBy("year").agg(
        F.min(
            F.struct(
                (F.col("file_name") != F.concat(F.col("_prefix"), F.lit(".csv"))).alias("_not_exact"),
                F.col("file_name"),
            )
        ).alias("_pick")
    )
    return ranked.select(F.col("year").cast("int").alias("year"), F.col("_pick.file_name").alias("file_name"))


def chosen_files(archive_files: DataFrame, years: Iterable[int] = rules.DEFAULT_YEARS) -> list[tuple[int, str]]:
    """The (year, file_name) choices, ascending by year; raises when no year has a file.

    The list is at most one entry per requested year, so it is small metadata on the driver; it
    lets the row scan prune files by name.
    """
    picked = sorted((int(r["year"]), r["file_name"]) for r in year_file_selection(archive_files, years).collect())
    if not picked:
        raise FileNotFoundError(f"no archive file matches any of the years {sorted(years)}")
    return picked


def chosen_rows(measurements: DataFrame, choice: list[tuple[int, str]]) -> DataFrame:
    """Rows of the chosen files, with `file_year`, the year each file was chosen for."""
    names = [name for _, name in choice]
    year_of = F.create_map(*[x for year, name in choice for x in (F.lit(name), F.lit(year))])
    return measurements.where(F.col("source_file").isin(names)).withColumn(
        "file_year", F.element_at(year_of, F.col("source_file")).cast("int")
    )


def read_order_provenance(measurements: DataFrame, archive_files: DataFrame,
                          years: Iterable[int] = rules.DEFAULT_YEARS,
                          lines_per_block: int = 1 << 16) -> DataFrame:
    """Each chosen row's file year and its 1-based global read position.

    The position orders by file year, then line number; ranks are dense and distinct. No task
    sees a whole file: lines are cut into blocks of `lines_per_block` line numbers, rows are
    ranked only within their block, and a block's offset is the sum of the row counts of all
    earlier blocks (a table with one row per block, far smaller than the rows).
    """
    choice = chosen_files(archive_files, years)
    rows = chosen_rows(measurements, choice).select("source_file", "line_no", "file_year")
    rows = rows.withColumn("_block", F.floor(F.col("line_no") / F.lit(lines_per_block)))
    blocks = rows.groupBy("file_year", "_block").agg(F.count("*").alias("_n"))
    files = blocks.groupBy("file_year").agg(F.sum("_n").alias("_file_n"))
    # One row per chosen file, so at most one per requested year.
    file_offsets = files.select(
        "file_year",
        (F.sum("_file_n").over(Window.orderBy("file_year")) - F.col("_file_n")).alias("_file_offset"),
    )
    block_offsets = blocks.select(
        "file_year",
        "_block",
        (F.sum("_n").over(Window.partitionBy("file_year").orderBy("_block")) - F.col("_n")).alias("_block_offset"),
    ).join(F.broadcast(file_offsets), "file_year")
    within = Window.partitionBy("file_year", "_block").orderBy("line_no")
    return rows.join(block_offsets, ["file_year", "_block"]).select(
        "source_file",
        "line_no",
        "file_year",
        (F.col("_file_offset") + F.col("_block_offset") + F.row_number().over(within)).cast("long").alias("read_rank"),
    )
