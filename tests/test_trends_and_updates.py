"""Trends, detection limits, conversion counts and the updatable clean table (all hand-made values are invented)."""

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from tidewater.operators.conversions import conversion_usage
from tidewater.operators.detection_limits import QUANTILES, detection_limit_statistics
from tidewater.operators.trends import site_trends
from tidewater.plans import jobs
from tidewater.plans.build import full_build
from tidewater.plans.update import KEY_COLUMNS, kept_rows
from tidewater.session import compiled_in_parts
from tidewater.sources.bucketed import bucketed_columns, write_in_buckets


def test_detection_limits_match_the_product_formula(spark):
    rng = random.Random(4)
    rows = [("A", "mg/l", float(v), q) for v, q in ((1, "<"), (1, "<"), (2, None), (3, ">"))]
    rows += [("B", "mg/l", float(rng.randrange(40)), rng.choice(["<", None, None])) for _ in range(300)]
    rows += [("C", "mg/l", 5.0, "<"), ("D", "mg/l", float("inf"), None), ("D", "mg/l", 2.0, None), (None, "mg/l", 1.0, None)]
    clean = spark.createDataFrame(rows, "Test string, Unit string, result double, reported_qualifier string")
    got = {r.Test: r for r in detection_limit_statistics(clean).collect()}
    assert set(got) == set("ABCD") and (got["A"]["median"], got["A"].p90, got["A"].max_limit) == (None, 3.0, 1.0)
    for test, r in got.items():
        mine = [(v, q == "<") for t, _, v, q in rows if t == test]
        measured = sorted({v for v, limit in mine if not limit})
        below = {
            v: math.prod(1 - mine.count((u, False)) / sum(x <= u for x, _ in mine) for u in measured if u >= v) for v in measured
        }
        expected = [max((v for v in measured if below[v] < q - 1e-9), default=None) for q in QUANTILES.values()]
        assert [r[name] for name in QUANTILES] == expected
        assert (r.n, r.n_below) == (len(mine), sum(limit for _, limit in mine))


def test_site_trends_match_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for site in ("rising", "level", "odd"):
        for year in range(2001, 2013):
            for month, season in ((1, "Winter"), (4, "Spring"), (7, "Summer")):
                for day in range(1, rng.randrange(2, 5)):
                    value = (year - 2000) * 2.0 if site == "rising" else 0.0
                    rows.append((site, "T", "mg/l", dt.datetime(year, month, day), season, value + rng.randrange(6)))
    rows += [("once", "T", "mg/l", dt.datetime(2001, 1, 1), "Winter", 1.0), ("odd", "T", "mg/l", None, None, 5.0)]
    rows += [("odd", "T", "mg/l", dt.datetime(2001, 1, 1), "Winter", float("inf")), (None, "T", None, None, None, 1.0)]
    clean = spark.createDataFrame(
        rows, "`Sampling Point` string, Test string, Unit string, Date timestamp_ntz, Season string, result double"
    )
    got = {r.sampling_point: r for r in site_trends(clean).collect()}
    assert set(got) == {"rising", "level", "odd"} and got["rising"].trend == "up"
    for site, r in got.items():
        values = {}
        for s, _, _, date, season, v in rows:
            if s == site and date and math.isfinite(v):
                values.setdefault(season, {}).setdefault(date.year, []).append(v)
        pairs, variance = [], 0.0
        for by_year in values.values():
            m = {y: median(v) for y, v in by_year.items()}
            pairs += [(m[b] - m[a], b - a) for a in m for b in m if a < b]
            counts = [list(m.values()).count(v) for v in set(m.values())]
            variance += sum(sign * t * (t - 1) * (2 * t + 5) / 18 for sign, t in ((1, len(m)), *((-1, t) for t in counts)))
        s = sum((d > 0) - (d < 0) for d, _ in pairs)
        z = (s - (s > 0) + (s < 0)) / math.sqrt(variance)
        assert (r.pairs, r.s) == (len(pairs), s) and math.isclose(r.z, z, abs_tol=1e-9)
        assert math.isclose(r.slope, median(d / years for d, years in pairs), abs_tol=1e-9)


def test_conversions_are_counted_by_rule(spark):
    rows = [("ug/l", "500", 0.5), (" \u00b5g/l", "20", 0.02), ("ntu", "3", 3.0), ("Ntu", "3", 3.0), (None, "1", 1.0), ("PSU", "7", 7.0)]
    clean = spark.createDataFrame(rows, "reported_unit string, reported_result string, result double")
    got = {r.rule: tuple(r)[1:] for r in conversion_usage(clean).collect()}
    assert len(got) == 12 and got["U1"] == ("ug/l", "mg/l", 2, 20.0, 500.0, 0.02, 0.5)
    assert got["U7"] == ("ntu", "NTU", 1, 3.0, 3.0, 3.0, 3.0) and got["U12"][0] == "g/kg, psu, \u2030" and got["U12"][2] == 1
    assert got["U2"] == ("ng/l", "mg/l", 0, None, None, None, None)


def test_updated_clean_table_equals_a_whole_build(spark, small_dir):
    updated = jobs.clean_table_update(spark, small_dir)
    whole = jobs.clean_full(spark, small_dir).withColumnRenamed("Sampling Point", "sampling_point")
    columns = [c for c in updated.columns if c != "added_in"]
    assert sorted(updated.select(columns).collect(), key=str) == sorted(whole.select(columns).collect(), key=str)
    key = ("source_file", "line_no")
    first = {}
    for year in (2023, 2024, 2025):
        for r in full_build(spark, small_dir, years=tuple(range(2000, year + 1))).clean.select(*key).collect():
            first.setdefault(tuple(r), year)
    assert {(r.source_file, r.line_no): r.added_in for r in updated.collect()} == {
        (r.source_file, r.line_no): first[r.source_file, r.line_no] for r in whole.select(*key).collect()
    }
    assert updated.where(F.col("added_in") > 2023).count() > 0


def test_an_update_leaves_stored_rows_where_they_are(spark, scratch):
    key = F.md5(F.col("id").cast("string").cast("binary")).alias("duplicate_key")
    rows = spark.range(1000).select(key, F.lit(2001).alias("file_year"), F.col("id").alias("line_no"), F.lit("2001.csv").alias("source_file"))
    write_in_buckets(rows, f"{scratch}/part", "duplicate_key", 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with bucketed_columns(spark, f"{scratch}/part", KEY_COLUMNS, "duplicate_key", 8) as part:
            kept = kept_rows(rows.where("line_no < 10").repartition(3), [part])
            assert kept.count() == 10
            plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1  # that of the new rows


def test_long_steps_are_compiled_in_parts_only_where_asked(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ZeroDivisionError), compiled_in_parts(spark):
        assert spark.conf.get(name) == "8000"
        1 / 0
    assert spark.conf.get(name) == before != "8000"
