"""Raw CSV records of archive files: charset audit and parsing by each file's own header.

`file_records` holds one row per CSV record (file_name, record_no, content bytes). The audit counts
records that are not valid UTF-8 over the whole file (never just its head) and picks the charset;
parsing decodes with that charset, splits fields with Spark's CSV parser (quoted fields, doubled
quotes), and maps every field to a column by the name in its file's header, so files whose columns
come in different orders line up. All of it is per-record work plus two small per-file tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.sources.csv_records import field_at, with_fields

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM_HEX = "EFBBBF"


def encoding_audit(records: DataFrame) -> DataFrame:
    """Per file: records, records that are not valid UTF-8, and the charset to read it with."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    per_file = records.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if(~valid).alias("bad_records")
    )
    return per_file.withColumn(
        "encoding", F.when(F.col("bad_records") == 0, F.lit(UTF8)).otherwise(F.lit(LATIN1))
    )


def decoded_records(records: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Records with `text`: the content decoded by the file's charset, a leading BOM removed."""
    audit = encoding_audit(records) if audit is None else audit
    with_charset = records.join(audit.select("file_name", "encoding"), "file_name")
    # the mark is three bytes whatever charset the rest of the file is read with
    marked = (F.col("record_no") == 1) & (F.hex(F.substring("content", 1, 3)) == F.lit(BOM_HEX))
    content = F.when(marked, F.substring("content", 4, 2**31 - 1)).otherwise(F.col("content"))
    text = F.when(F.col("encoding") == F.lit(UTF8), F.decode(content, UTF8)).otherwise(F.decode(content, LATIN1))
    return with_charset.withColumn("text", text)


def record_parse(records: DataFrame, max_fields: int | None = None) -> DataFrame:
    """One row per data record: file_name, record_no and one text column per measurement column.

    Header names map to measurement columns ('Result' as well as 'result' to `result`); columns a
    file lacks are null. Empty fields and the usual null tokens become null; other text is kept
    untrimmed. A header-only file yields no rows. `max_fields` bounds the fields read per record;
    by default it is the widest header, found with one small aggregate over header records.
    """
    decoded = decoded_records(records).select("file_name", "record_no", "text")
    headers = decoded.where(F.col("record_no") == 1)
    if max_fields is None:
        widest = headers.agg(F.max(F.size(F.split("text", ",", -1))).alias("w")).first()["w"]
        max_fields = int(widest or 1)
    name_map = F.create_map(*[x for k, v in rules.HEADER_TO_COLUMN.items() for x in (F.lit(k), F.lit(v))])
    header_cols = with_fields(headers.select("file_name", "text"), "text", max_fields).select(
        "file_name", F.transform("_fields", lambda h: F.coalesce(F.element_at(name_map, h), h)).alias("_names")
    )
    places = header_cols.select("file_name", *[F.array_position("_names", F.lit(c)).alias(f"_{c}") for c in rules.MEASUREMENT_COLUMNS])
    joined = with_fields(decoded.where(F.col("record_no") > 1), "text", max_fields).join(places, "file_name")

    def field(col: str):
        place = F.col(f"_{col}")
        return field_at(F.when(place > 0, (place - 1).cast("int")))

    return joined.select("file_name", "record_no", *[field(c).alias(c) for c in rules.MEASUREMENT_COLUMNS])


# ---------------------------------------------------------------- reference SQL

# Records, invalid UTF-8 records and charset per file. The validity test is written with a
# byte-level regular expression over the hex form of the content.
_UTF8_HEX = (
    "^(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*$"
)
ENCODING_AUDIT_SQL = f"""SELECT file_name, count(*) AS records,
  count_if(NOT regexp_matches(hex(content), '{_UTF8_HEX}')) AS bad_records,
  CASE WHEN count_if(NOT regexp_matches(hex(content), '{_UTF8_HEX}')) = 0 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding
FROM file_records GROUP BY file_name"""
