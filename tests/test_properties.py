"""Properties of the build and its operators: accounting, uniqueness, idempotence, plans."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators.quality import qa_checks
from tidewater.operators.quantiles import exact_quantiles
from tidewater.operators.statistics import monthly_test_series
from tidewater.plans import jobs
from tidewater.plans.build import STAGES, full_build


def test_every_raw_row_is_accounted_for(spark, small_dir):
    b = full_build(spark, small_dir)
    funnel = jobs.filter_funnel(spark, small_dir).orderBy("step").collect()
    assert [r["stage"] for r in funnel] == list(STAGES)
    assert funnel[0]["rows_in"] == b.raw.count()
    assert funnel[-1]["rows_out"] == b.clean.count()
    for a, c in zip(funnel, funnel[1:]):
        assert a["rows_out"] == c["rows_in"]


def test_no_nan_results(spark, odd_dir):
    assert jobs.clean_full(spark, odd_dir).where(F.isnan("result")).count() == 0


def test_standardising_twice_changes_nothing(spark, small_dir):
    from tidewater.operators.cleaning import standardise

    once = jobs.standardise_units(spark, small_dir)
    again = standardise(once.withColumnRenamed("result", "result_text").withColumn("result_text", F.col("result_text").cast("string")))
    diff = once.join(again.withColumnsRenamed({"Unit": "u2", "result": "r2", "Test": "t2"}), ["source_file", "line_no"])
    bad = diff.where(~F.col("Unit").eqNullSafe(F.col("u2")) | ~F.col("Test").eqNullSafe(F.col("t2")))
    assert bad.count() == 0


def test_flags_and_coordinates_keep_row_count(spark, small_dir):
    b = full_build(spark, small_dir)
    assert b.clean.count() == b.deduplicated.count()
    assert jobs.flag_outliers(spark, small_dir).count() == jobs.standardise_units(spark, small_dir).count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.test_statistics(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.test_statistics(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _numpy_style(values, q):
    xs = sorted(values)
    h = (len(xs) - 1) * q
    i = int(h // 1)
    j = min(i + 1, len(xs) - 1)
    t = h - i
    if t == 0:
        return xs[i]
    d = xs[j] - xs[i]
    return xs[i] + d * t if t < 0.5 else xs[j] - d * (1 - t)


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 5000)) / 7) for _ in range(6000)]
    rows += [(f"g{i}", float(rng.randint(-50, 50))) for i in range(40) for _ in range(rng.randint(1, 9))]
    rows += [("ties", 2.5)] * 10 + [("one", 1.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, medians=("median",), buckets=8).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for name, q in probs.items():
            assert got[g][name] == _numpy_style(vs, q), (g, name)
        xs = sorted(vs)
        mid = (xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2
        assert got[g]["median"] == mid


def test_cleaning_plan_has_no_python_and_one_row_shuffle(spark, small_dir):
    plan = full_build(spark, small_dir).deduplicated._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(Date") == 1


@pytest.mark.parametrize("name", ["sites_within_radius"])
def test_neighbour_pairs_are_unordered_and_distinct(spark, small_dir, name):
    pairs = getattr(jobs, name)(spark, small_dir)
    assert pairs.where(F.col("site_a") >= F.col("site_b")).count() == 0


def test_shuffle_joins_give_the_same_results_as_broadcasts(spark, small_dir):
    broadcast = sorted(jobs.test_statistics(spark, small_dir).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(jobs.test_statistics(spark, small_dir).collect())
        plan = full_build(spark, small_dir).staged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    assert shuffled == broadcast


def test_read_ranks_across_many_blocks_match_a_global_ranking(spark, small_dir):
    from pyspark.sql import Window

    from tidewater.sources import archive as A

    m = A.read_table(spark, small_dir, "measurements")
    files = A.read_table(spark, small_dir, "archive_files")
    blocked = A.read_order_provenance(m, files, lines_per_block=7)
    whole = A.chosen_rows(m, A.chosen_files(files)).select(
        "source_file", "line_no", F.row_number().over(Window.orderBy("file_year", "line_no")).alias("want")
    )
    joined = blocked.join(whole, ["source_file", "line_no"])
    assert joined.count() == whole.count()
    assert joined.where(F.col("read_rank") != F.col("want")).count() == 0


def test_quantiles_of_infinite_values_are_not_nan(spark):
    from tidewater.operators.quantiles import exact_quantiles

    values = [1.0, *[float("inf")] * 4]
    df = spark.createDataFrame([("t", v) for v in values], "k string, v double")
    row = exact_quantiles(df, ["k"], "v", {"p10": 0.1, "p90": 0.9}).first()
    assert (row.p10, row.p90) == (float("inf"), float("inf"))


def test_infinite_positions_lie_in_no_square_and_near_no_site(spark):
    from tidewater.operators import exploration, spatial

    rows = [("a", "t", 100.0, 100.0), ("b", "t", 200.0, 100.0), ("c", "t", float("inf"), 100.0)]
    df = spark.createDataFrame(rows, "`Sampling Point` string, Test string, Easting double, Northing double")
    assert [r.rows for r in exploration.grid_square_summary(df).collect()] == [2]
    sites = df.selectExpr("`Sampling Point` AS site", "Easting AS easting", "Northing AS northing")
    assert [(r.site_a, r.site_b) for r in spatial.sites_within_radius(sites).collect()] == [("a", "b")]


def test_quality_reports_of_an_empty_table(spark, small_dir):
    from tidewater.operators import quality

    empty = jobs.clean_full(spark, small_dir).limit(0)
    assert quality.qa_overview(empty).first().total_rows == 0
    assert {r.n for r in quality.qa_checks(empty).collect()} == {0}


def test_plans_read_only_what_they_need(spark, small_dir):
    plan = jobs.rows_per_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryRelation" not in plan and "measurement_uri" not in plan


def test_duplicate_conflicts_compare_with_the_kept_row_only(spark):
    from tidewater.operators.quality import duplicate_conflicts

    inf = float("inf")
    rows = [("a", 1, 0.5, "mg/l"), ("a", 2, 0.5, "mg/l"), ("a", 3, 0.6, "mg/l"), ("a", 4, 0.5, None),
            ("b", 5, inf, None), ("b", 6, inf, None), ("b", 7, 1.0, None)]
    df = spark.createDataFrame(
        [("f", n, 2001, None, site, "river", "t", v, u) for site, n, v, u in rows],
        "source_file string, line_no long, file_year int, Date timestamp_ntz, `Sampling Point` string, Type string, "
        "Test string, result double, Unit string",
    )
    assert {(r.line_no, r.kept_line_no) for r in duplicate_conflicts(df).collect()} == {(3, 1), (4, 1), (7, 5)}


def test_means_of_very_small_results_keep_their_digits(spark):
    rows = spark.createDataFrame([("T", "mg/l", dt.datetime(2020, 5, d), 1.2345678e-12) for d in (1, 2)], "Test string, Unit string, Date timestamp_ntz, result double")
    assert monthly_test_series(rows).first()["mean"] == pytest.approx(1.2345678e-12, rel=1e-12)


def test_checks_leave_rows_where_deduplication_put_them(spark, small_dir):
    plan = qa_checks(full_build(spark, small_dir).clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(Date") == 1 and plan.count("Window ") == 1
