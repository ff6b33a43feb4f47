"""Site positions: one position per site, neighbours within a radius, regional clusters.

Neighbour search is a grid join: each site falls in one square cell whose side is the radius, and
is matched only against sites of its own and the eight surrounding cells, so candidate pairs are
local (an equi-join on the cell, not a cross join) and every pair within the radius is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import is_finite, single_spaced
from tidewater.plans import build_sql as S
from tidewater.session import compiled_in_parts


def site_positions(clean_with_grid: DataFrame) -> DataFrame:
    """Each labelled site's grid position taken from its first clean row (read order) that has one.

    Rows are first reduced to the earliest line per site, position and file year, which needs no sorting.
    """
    rows = clean_with_grid.where(
        F.col("`Sampling Point`").isNotNull() & F.col("Easting").isNotNull() & F.col("Northing").isNotNull()
    )
    site = F.col("`Sampling Point`").alias("site")
    first_lines = rows.groupBy(site, "Easting", "Northing", "file_year").agg(F.min("line_no").alias("line_no"))
    first = first_lines.groupBy("site").agg(F.min(F.struct("file_year", "line_no", "Easting", "Northing")).alias("_first"))
    return first.select("site", F.col("_first.Easting").alias("easting"), F.col("_first.Northing").alias("northing"))


def sites_within_radius(positions: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Every unordered pair of distinct sites at most `radius_m` apart: site_a < site_b, distance_m."""
    cells = positions.where(is_finite(F.col("easting")) & is_finite(F.col("northing"))).withColumns(
        {
            "_cx": F.floor(F.col("easting") / F.lit(radius_m)).cast("long"),
            "_cy": F.floor(F.col("northing") / F.lit(radius_m)).cast("long"),
        }
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = cells.select(
        F.col("site").alias("site_b"), F.col("easting").alias("e_b"), F.col("northing").alias("n_b"),
        F.explode(offsets).alias("_o"), "_cx", "_cy",
    ).select("site_b", "e_b", "n_b", (F.col("_cx") + F.col("_o.dx")).alias("_cx"), (F.col("_cy") + F.col("_o.dy")).alias("_cy"))
    left = cells.select(F.col("site").alias("site_a"), F.col("easting").alias("e_a"), F.col("northing").alias("n_a"), "_cx", "_cy")
    pairs = left.join(probes, ["_cx", "_cy"]).where(F.col("site_a") < F.col("site_b"))
    dist = F.sqrt(F.pow(F.col("e_a") - F.col("e_b"), 2) + F.pow(F.col("n_a") - F.col("n_b"), 2))
    return pairs.select("site_a", "site_b", dist.alias("distance_m")).where(F.col("distance_m") <= F.lit(radius_m))


def site_against_neighbours(clean_with_grid: DataFrame, radius_m: float = 10000.0) -> DataFrame:
    """Each site's median per type, test and unit beside the median of the medians of the sites around it.

    Labels that differ in white space only are one site. Rows are read once and reduced to one median and the
    first position per site and quantity, which are stored before sites meet.
    """
    rows = clean_with_grid.withColumn("Sampling Point", single_spaced("`Sampling Point`"))
    quantity = ["Type", "Test", "Unit"]
    place = F.struct("file_year", "line_no", "Easting", "Northing")
    levels = (
        rows.withColumnRenamed("Sampling Point", "site").where("site is not null").groupBy("site", *quantity)
        .agg(
            F.median(F.when(is_finite(F.col("result")), F.col("result"))).alias("median"),
            F.min(F.when(F.col("Easting").isNotNull() & F.col("Northing").isNotNull(), place)).alias("first"),
        )
    )
    with compiled_in_parts(rows.sparkSession):
        levels = levels.checkpoint()
    positions = levels.groupBy("site").agg(F.min("first").alias("first")).where("first is not null").select(
        "site", F.col("first.Easting").alias("easting"), F.col("first.Northing").alias("northing")
    )
    medians = levels.where("Test is not null and Unit is not null and median is not null").select("site", *quantity, "median").join(
        positions.select("site"), "site", "left_semi"
    )
    pairs = sites_within_radius(positions, radius_m)
    both_ways = F.array(*[
        F.struct(F.col(a).alias("site"), F.col(b).alias("other")) for a, b in (("site_a", "site_b"), ("site_b", "site_a"))
    ])
    around = (
        pairs.select(F.inline(both_ways))
        .join(medians.withColumnsRenamed({"site": "other", "median": "level"}), "other")
        .groupBy("site", *quantity).agg(F.count("*").alias("neighbours"), F.median("level").alias("neighbour_median"))
    )
    return medians.join(around, ["site", *quantity], "left").select(
        F.col("site").alias("sampling_point"), *quantity, "median",
        F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), "neighbour_median",
    )


# ---------------------------------------------------------------- reference SQL

# Pairs of clean full-mode sites within one kilometre (brute force over all pairs).
SITES_WITHIN_RADIUS_SQL = S.clean_ctes() + """, pos AS (
  SELECT "Sampling Point" AS site, arg_min("Easting", (file_year, line_no)) AS e, arg_min("Northing", (file_year, line_no)) AS n
  FROM clean WHERE "Sampling Point" IS NOT NULL AND "Easting" IS NOT NULL AND "Northing" IS NOT NULL GROUP BY 1)
SELECT a.site AS site_a, b.site AS site_b, sqrt(pow(a.e - b.e, 2) + pow(a.n - b.n, 2)) AS distance_m
FROM pos a JOIN pos b ON a.site < b.site WHERE sqrt(pow(a.e - b.e, 2) + pow(a.n - b.n, 2)) <= 1000.0"""


# Each site's medians against those of all sites within ten kilometres (brute force over all pairs).
SITE_AGAINST_NEIGHBOURS_SQL = S.clean_ctes() + f""", s AS (
  SELECT *, regexp_replace({S.strip('"Sampling Point"')}, '{S.WS}+', ' ', 'g') AS site FROM clean),
pos AS (SELECT site, arg_min("Easting", (file_year, line_no)) AS e, arg_min("Northing", (file_year, line_no)) AS n
  FROM s WHERE site IS NOT NULL AND "Easting" IS NOT NULL AND "Northing" IS NOT NULL GROUP BY 1),
m AS (SELECT site, e, n, "Type", "Test", "Unit", median(result) AS median FROM s JOIN pos USING (site)
  WHERE "Test" IS NOT NULL AND "Unit" IS NOT NULL AND isfinite(result) GROUP BY ALL)
SELECT a.site AS sampling_point, a."Type", a."Test", a."Unit", a.median, count(b.site) AS neighbours, median(b.median) AS neighbour_median
FROM m a LEFT JOIN m b ON a."Type" = b."Type" AND a."Test" = b."Test" AND a."Unit" = b."Unit" AND a.site <> b.site
  AND sqrt(pow(a.e - b.e, 2) + pow(a.n - b.n, 2)) <= 10000.0 GROUP BY 1, 2, 3, 4, 5"""
