"""What the archive's unread files hold that the file chosen for their year does not.

A year may have several files, such as a first issue and a revision, of which a build reads one. Rows are
compared by a digest of all their text, so equal rows meet without moving their columns; only rows that differ
are then looked up by their measurement identifier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.plans import build_sql as S
from tidewater.sources.archive import chosen_files, chosen_rows


def unread_files(archive_files: DataFrame, choice: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The (year, file_name) of the listing's yearly files that were not chosen: names only, few per year."""
    chosen = dict(choice)
    year = F.substring("file_name", 1, 4)
    names = archive_files.where(F.col("file_name").endswith(".csv") & year.isin([str(y) for y in chosen]))
    found = {r.file_name for r in names.select("file_name").distinct().collect()}
    return sorted((int(name[:4]), name) for name in found - set(chosen.values()))


def year_file_differences(
    measurements: DataFrame, archive_files: DataFrame, years: Iterable[int] = rules.DEFAULT_YEARS
) -> DataFrame:
    """One row per row of an unread file: whether the chosen file has it the same, changed or not at all.

    A changed row is held against the row of the chosen file with its identifier that differs in the fewest
    columns; of equals, the first line. Identifiers name one measurement, so few rows meet under one. Chosen files
    of years without an unread file are not read.
    """
    choice = chosen_files(archive_files, years)
    unread = unread_files(archive_files, choice)
    compared = [c for c in measurements.columns if c not in ("source_file", "line_no")]
    digest = F.unhex(F.md5(F.to_json(F.struct(*compared)).cast("binary")))  # leaves out nulls, so they differ from empty text
    new = chosen_rows(measurements, unread or choice).where(F.lit(bool(unread))).withColumn("digest", digest)
    years_compared = {year for year, _ in unread}
    old = chosen_rows(measurements, [c for c in choice if c[0] in years_compared] or choice).withColumn("digest", digest)

    row, uri = ["file_year", "digest"], ["file_year", "measurement_uri"]
    different = new.join(old.select(row), row, "left_anti").select("file_year", "digest", *compared).dropDuplicates(row)
    met = old.join(different.select(uri), uri, "left_semi").groupBy("file_year", *compared).agg(F.min("line_no").alias("line_no"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in compared
    ]))
    same_uri = (F.col("a.file_year") == F.col("b.file_year")) & (F.col("a.measurement_uri") == F.col("b.measurement_uri"))
    pairs = different.alias("a").join(met.alias("b"), same_uri, "left").select(
        "a.file_year", "a.digest", "b.line_no", F.when(F.col("b.line_no").isNotNull(), changes).alias("changes")
    )
    nearest = pairs.groupBy(row).agg(
        F.min(F.when(F.col("line_no").isNotNull(), F.struct(F.size("changes"), "line_no", "changes"))).alias("nearest"),
        F.lit(True).alias("differs"),
    )
    chosen_file = F.element_at(F.create_map(*[F.lit(x) for pair in choice for x in pair]), F.col("file_year"))
    return new.select("source_file", "line_no", *row).join(nearest, row, "left").select(
        "source_file", "line_no", F.col("file_year").alias("year"), chosen_file.alias("chosen_file"),
        F.when(F.col("differs").isNull(), "same").when(F.col("nearest").isNull(), "missing").otherwise("changed").alias("status"),
        F.array_join("nearest.changes", ", ").alias("changed_columns"),
    )


# ---------------------------------------------------------------- reference SQL

_COMPARED = rules.MEASUREMENT_COLUMNS
_DIFFERENT = ", ".join(f"CASE WHEN u.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _COMPARED)

# Rows of unread yearly files against the rows of the chosen file, compared column by column.
YEAR_FILE_DIFFERENCES_SQL = "WITH " + S.chosen_ctes() + f""", u AS (
  SELECT m.*, c.year, c.file_name AS chosen_file FROM measurements m JOIN archive_files f ON f.file_name = m.source_file
  JOIN chosen c ON left(m.source_file, 4) = CAST(c.year AS VARCHAR) AND m.source_file <> c.file_name
  WHERE m.source_file LIKE '%.csv'),
met AS (SELECT u.source_file, u.line_no, r.line_no AS other_line, list_filter([{_DIFFERENT}], lambda x: x IS NOT NULL) AS changes
  FROM u JOIN raw r ON r.file_year = u.year AND r.measurement_uri = u.measurement_uri),
best AS (SELECT source_file, line_no, arg_min(changes, (len(changes), other_line)) AS changes FROM met GROUP BY 1, 2)
SELECT u.source_file, u.line_no, CAST(u.year AS INTEGER) AS year, u.chosen_file,
  CASE WHEN same THEN 'same' WHEN changes IS NULL THEN 'missing' ELSE 'changed' END AS status,
  CASE WHEN NOT same THEN array_to_string(changes, ', ') END AS changed_columns
FROM (SELECT u.*, EXISTS (SELECT 1 FROM raw r WHERE r.file_year = u.year
    AND {" AND ".join(f"r.{c} IS NOT DISTINCT FROM u.{c}" for c in _COMPARED)}) AS same FROM u) u
LEFT JOIN best USING (source_file, line_no)"""
