"""The cleaning build: raw archive rows to one analysis-ready measurement table.

Stages, in the order that defines which rows come out:

1. choose one file per year and read its rows (file year attached);
2. count raw rows per test over all chosen rows (full mode), before any filter;
3. per row: drop placeholder coordinates, non-water types, non-quantitative units and tests,
   then rare tests (full mode) or non-panel tests (electrochemistry mode);
4. parse results, respell units, alias tests, convert units; drop missing results; flag outliers;
5. keep the first row in read order per (Date, Sampling Point, Type, Test);
6. add WGS-84 latitude and longitude from the grid coordinates.

Filters see units and test names before they are normalised, outlier flags follow conversion, and
deduplication follows every filter so an invalid first row never hides a valid later one.

Everything is one lazy plan. The only full-row shuffle is the deduplication; the test count is a
partially aggregated count whose (small) result is broadcast after a size check; coordinates are
converted per row with no join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions.geo import with_wgs84
from tidewater.operators import cleaning as C
from tidewater.operators.slash_dates import with_slash_dates_read
from tidewater.sources.archive import chosen_files, chosen_rows, read_table

# Removal stages in the order the build applies them.
STAGES: tuple[str, ...] = (
    "dummy_coordinates",
    "excluded_or_unlisted_type",
    "non_quantitative_unit",
    "non_quantitative_test",
    "rare_test",
    "missing_result",
    "duplicate",
)

PUBLIC_COLUMNS: tuple[str, ...] = (
    "Sampling Point", "Type", "Date", "Test", "result", "Unit", "Season", "SourceYear",
)


@dataclass(frozen=True)
class BuildOptions:
    """Parameters of one build.

    mode: 'full' (every water test with at least `min_test_count` raw rows over the chosen files;
    a threshold of 0 or less keeps every test) or 'electrochemistry' (the fixed panel of tests).
    years: which yearly files to use; they also set duplicate precedence (earlier years first).
    flag_outliers: add `outlier_flag`.
    read_slash_dates: also date samples whose time is written with slashes, in the order of day and month
    that fits most such values of their file. Otherwise they stay undated.
    """

    mode: str = "full"
    years: tuple[int, ...] = rules.DEFAULT_YEARS
    min_test_count: int = rules.DEFAULT_MIN_TEST_COUNT
    flag_outliers: bool = True
    read_slash_dates: bool = False

    def normalised(self) -> BuildOptions:
        mode = self.mode.strip().lower()
        if mode not in rules.MODES:
            raise ValueError(f"unknown mode {self.mode!r}; choose one of {', '.join(rules.MODES)}")
        return replace(self, mode=mode, years=tuple(self.years))


class CleanBuild:
    """Lazy DataFrames of one build over a `measurements` table and an archive file listing.

    Creating it reads only the file listing (to choose files). Each property is a lazy plan;
    `clean` is the analysis-ready table.
    """

    def __init__(
        self,
        measurements: DataFrame,
        archive_files: DataFrame,
        options: BuildOptions | None = None,
    ):
        self.options = (options or BuildOptions()).normalised()
        self.choice = chosen_files(archive_files, self.options.years)
        self.archive_files = archive_files
        self.measurements = with_slash_dates_read(measurements) if self.options.read_slash_dates else measurements

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, options: BuildOptions | None = None
    ) -> CleanBuild:
        """A build over the `measurements` and `archive_files` Parquet tables of a folder."""
        m, files = read_table(spark, data_dir, "measurements"), read_table(spark, data_dir, "archive_files")
        return cls(m, files, options)

    @classmethod
    def from_csv_folder(
        cls, spark: SparkSession, folder: str, options: BuildOptions | None = None
    ) -> CleanBuild:
        """A build straight over a folder of yearly CSV exports."""
        from tidewater.sources.csv_archive import read_csv_archive

        years = (options or BuildOptions()).years
        measurements, listing = read_csv_archive(spark, folder, years)
        return cls(measurements, listing, options)

    # ------------------------------------------------------------ inputs

    @cached_property
    def raw(self) -> DataFrame:
        """Every row of the chosen files, with `file_year`."""
        return chosen_rows(self.measurements, self.choice)

    @property
    def uses_frequency_filter(self) -> bool:
        return self.options.mode == "full" and self.options.min_test_count > 0

    @cached_property
    def frequent(self) -> DataFrame:
        """Raw test names kept by the frequency threshold (full mode)."""
        return C.frequent_tests(self.raw, self.options.min_test_count)

    @cached_property
    def shaped(self) -> DataFrame:
        return C.shape_rows(self.raw)

    # ------------------------------------------------------------ filtered rows

    def _row_filters(self) -> list[Column]:
        return [
            C.is_real_position(),
            C.is_water_type(),
            C.is_quantitative_unit(),
            C.is_quantitative_test(),
        ]

    @cached_property
    def staged(self) -> DataFrame:
        """Rows passing every filter, converted and flagged, before deduplication."""
        df = self.shaped
        for keep in self._row_filters():
            df = df.where(keep)
        if self.options.mode == "electrochemistry":
            df = df.where(C.is_panel_test())
        elif self.uses_frequency_filter:
            df = C.keep_frequent_tests(df, self.frequent)
        df = C.standardise(df.where(C.has_result()))
        if self.options.flag_outliers:
            df = C.with_outlier_flag(df)
        return df

    @cached_property
    def deduplicated(self) -> DataFrame:
        """First row in read order per (Date, Sampling Point, Type, Test), grid columns kept."""
        return C.keep_first_per_key(self.staged)

    @cached_property
    def clean_with_grid(self) -> DataFrame:
        """The clean rows with Latitude and Longitude, still carrying Easting, Northing and provenance."""
        return with_wgs84(self.deduplicated)

    @cached_property
    def clean(self) -> DataFrame:
        """The analysis-ready table: public columns, pass-through columns, position, provenance."""
        df = self.clean_with_grid
        flag = ["outlier_flag"] if self.options.flag_outliers else []
        fixed = set(PUBLIC_COLUMNS) | {"outlier_flag", "Easting", "Northing", "Latitude", "Longitude"} | set(C.PROVENANCE)
        extra = [c for c in df.columns if c not in fixed]
        return df.select(
            *[F.col(f"`{c}`") for c in PUBLIC_COLUMNS], *flag, *extra,
            "Latitude", "Longitude", "source_file", "line_no", "file_year",
        )

    # ------------------------------------------------------------ accounting

    @cached_property
    def stage_counts(self) -> DataFrame:
        """Rows per (file, removal stage) from one pass over the raw rows."""
        from tidewater.operators.quality import stage_counts

        return stage_counts(self.removal_stages)

    @cached_property
    def removal_stages(self) -> DataFrame:
        """Every chosen row with `removed_at`: the first stage (1-6) that removes it, or 0 if kept.

        Stage 7 (duplicates) needs the deduplication and is counted from `deduplicated`.
        """
        df = self.shaped
        if self.options.mode == "electrochemistry":
            df = df.withColumn("_test_ok", C.is_panel_test())
        elif self.uses_frequency_filter:
            flags = self.frequent.withColumn("_test_ok", F.lit(True))
            df = df.join(flags, "Test", "left").withColumn("_test_ok", F.coalesce("_test_ok", F.lit(False)))
        else:
            df = df.withColumn("_test_ok", F.lit(True))
        test_ok = F.col("_test_ok")
        checks = [*self._row_filters(), test_ok, C.has_result()]
        stage = None
        for i, ok in enumerate(checks, start=1):
            stage = F.when(~ok, F.lit(i)) if stage is None else stage.when(~ok, F.lit(i))
        return df.withColumn("removed_at", stage.otherwise(F.lit(0))).drop("_test_ok")


def full_build(spark: SparkSession, data_dir: str, **options) -> CleanBuild:
    """A full-mode build over the `measurements` and `archive_files` tables of a data folder."""
    return CleanBuild.from_folder(spark, data_dir, BuildOptions(mode="full", **options))


def electrochemistry_build(spark: SparkSession, data_dir: str, **options) -> CleanBuild:
    """An electrochemistry-mode build over the tables of a data folder."""
    return CleanBuild.from_folder(spark, data_dir, BuildOptions(mode="electrochemistry", **options))


def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of a full-mode build with default settings."""
    return full_build(spark, data_dir).clean


def clean_electrochemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of an electrochemistry-mode build with default settings."""
    return electrochemistry_build(spark, data_dir).clean
