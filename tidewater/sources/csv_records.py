"""Cut CSV files into records in parallel, also where quoted fields hold line breaks.

A line starts a record if the quotes before it in the file are even in number. To know that without reading
a file from its start, quotes are counted line by line within each split of a file, and the splits' totals
are added up along the file. Lines then go to their records by number; only the lines of records with line
breaks are put together again. All lines are dealt out once, by split, so a file of any size is read by as
many tasks as it has splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import null_if_token

LATIN1 = "ISO-8859-1"
#: Stands for no null text, as the field value never occurs; empty fields then stay empty text.
NO_NULL = "\u0000\u0001"
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": NO_NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line with its file, its record's number (the header's is 0) and whether it is a whole record.

    Blank lines between records are left out. Files with a line that is not valid UTF-8 are read as
    ISO-8859-1.
    """
    split, place = ["source_file", "_split"], "_line"
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias(place), "value",
    )
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = Window.partitionBy(*split).orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.select("*", quotes.alias("_quotes"), (F.replace("value", F.lit("\r"), F.lit("")) != "").alias("_filled"))
    lines = lines.withColumn("_odd", (F.sum("_quotes").over(so_far) - F.col("_quotes")) % 2)

    filled = F.col("_filled")
    totals = lines.groupBy(*split).agg(
        (F.sum("_quotes") % 2).alias("_flips"), F.count_if((F.col("_odd") == 0) & filled).alias("_even_lines"),
        F.count_if((F.col("_odd") == 1) & filled).alias("_odd_lines"), F.count_if(~F.is_valid_utf8("value")).alias("_bad"),
    )
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("source_file")
    starts = (
        totals.withColumn("_open", F.coalesce(F.sum("_flips").over(before), F.lit(0)) % 2)
        .withColumn("_starts", F.when(F.col("_open") == 0, F.col("_even_lines")).otherwise(F.col("_odd_lines")))
        .select(
            *split, "_open", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_records_before"),
            (F.sum("_bad").over(whole_file) > 0).alias("_latin1"),
        )
    )
    outside = F.col("_odd") == F.col("_open")
    text = F.when(F.col("_latin1"), F.decode(F.col("value").cast("binary"), LATIN1)).otherwise(F.col("value"))
    return (
        lines.join(starts, split)
        .withColumn("_record", F.col("_records_before") + F.count_if(outside & filled).over(so_far) - 1)
        .where(~outside | filled)
        .select("source_file", "_record", "_split", place, text.alias("text"), (outside & (F.col("_quotes") % 2 == 0)).alias("_whole"))
    )


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(source_file, record_no, text): every record of the files, the header with number 0."""
    lines = numbered_lines(spark, paths)
    whole = lines.where("_whole").select("source_file", F.col("_record").alias("record_no"), "text")
    parts = F.array_sort(F.collect_list(F.struct("_split", "_line", "text")))
    joined = lines.where("not _whole").groupBy("source_file", F.col("_record").alias("record_no")).agg(
        F.array_join(F.transform(parts, lambda part: part["text"]), "\n").alias("text")
    )
    text = F.col("text")
    without_end = F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    return whole.unionByName(joined).withColumn("text", without_end)


def with_fields(records: DataFrame, text: str, width: int) -> DataFrame:
    """The records with `_fields`, the fields of their text as an array, in place of the text.

    Text that stands for a missing value is null. One expression checks all fields: the check written out for
    each column makes a method too long for the JVM to compile. The parser's row goes through a generator, which
    keeps it from being run anew for every field.
    """
    schema = ", ".join(f"_f{i} string" for i in range(width))
    others = [c for c in records.columns if c != text]
    parsed = records.select(*others, F.inline(F.array(F.from_csv(F.col(text), schema, CSV_OPTIONS | {"multiLine": "true"}))))
    fields = F.array(*[f"_f{i}" for i in range(width)])
    return parsed.select(*others, F.transform(fields, lambda field: null_if_token(field)).alias("_fields"))


def field_at(position: Column) -> Column:
    """The field at a position from 0; null if the position is."""
    return F.get("_fields", position)
