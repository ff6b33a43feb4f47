"""Raw record parsing, the counting stream, approximate summaries and model outputs."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from tidewater.operators import models as M
from tidewater.plans import jobs
from tidewater.plans.build import  full_build
from tidewater.plans.report_set import write_report_set


def test_header_only_file_yields_no_rows(spark, small_dir):
    assert jobs.record_parse(spark, small_dir).where(F.col("file_name") == "2011.csv").count() == 0


def test_charset_audit_and_decoding(spark):
    from tidewater.sources import records as R

    # Made-up records: a Latin-1 file whose only non-ASCII byte (a micro sign) is near its end,
    # and a UTF-8 file whose header starts with a byte-order mark.
    header = b"@id,determinand.unit.label,Result"
    rows = [("a.csv", 1, header), ("a.csv", 2, b"m-1,mg/l,1"), ("a.csv", 3, b'm-2,"\xb5g/l",2'),
            ("b.csv", 1, b"\xef\xbb\xbf" + header), ("b.csv", 2, "m-3,\u00b5g/l,\"1,5\"\"x\"".encode())]
    recs = spark.createDataFrame(rows, "file_name string, record_no long, content binary")
    audit = {r["file_name"]: (r["records"], r["bad_records"], r["encoding"]) for r in R.encoding_audit(recs).collect()}
    assert audit == {"a.csv": (3, 1, "ISO-8859-1"), "b.csv": (2, 0, "UTF-8")}
    parsed = {(r["file_name"], r["record_no"]): r for r in R.record_parse(recs).collect()}
    assert parsed[("a.csv", 3)]["determinand_unit"] == "µg/l" and parsed[("a.csv", 3)]["result"] == "2"
    assert parsed[("b.csv", 2)]["measurement_uri"] == "m-3" and parsed[("b.csv", 2)]["result"] == '1,5"x'
    assert parsed[("b.csv", 2)]["material_type"] is None


def test_stream_counts_survive_a_restart(spark, small_dir):
    expected = {r["Test"]: r["n"] for r in jobs.test_frequencies(spark, small_dir).collect()}
    first = {r["Test"]: r["n"] for r in jobs.stream_test_counts(spark, small_dir).collect()}
    second = {r["Test"]: r["n"] for r in jobs.stream_test_counts(spark, small_dir).collect()}
    assert first == expected and second == expected


def test_approx_distinct_sites_within_five_percent(spark, small_dir):
    exact = {r["SourceYear"]: r["n"] for r in jobs.clean_full(spark, small_dir).where(F.col("`Sampling Point`").isNotNull())
             .groupBy("SourceYear").agg(F.count_distinct("`Sampling Point`").alias("n")).collect()}
    est = {r["SourceYear"]: r["sites_est"] for r in jobs.approx_distinct_sites_per_year(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for y, n in exact.items():
        assert abs(est[y] - n) <= 0.05 * n and est[y] >= 1


def test_approx_quantile_ranks_within_one_percent(spark, small_dir):
    clean = jobs.clean_full(spark, small_dir)
    values = {}
    for r in clean.where(F.col("Test").isNotNull() & F.col("Unit").isNotNull()).select("Test", "Unit", "result").collect():
        values.setdefault((r["Test"], r["Unit"]), []).append(r["result"])
    for r in jobs.approx_test_quantiles(spark, small_dir).collect():
        xs = sorted(values[(r["Test"], r["Unit"])])
        n = len(xs)
        assert r["n"] == n
        for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_unit_inference_held_out_accuracy(spark, odd_dir):
    acc = M.unit_inference_accuracy(full_build(spark, odd_dir).removal_stages).first()
    assert acc["held_out"] > 100 and acc["accuracy"] > 0.9


def test_every_unitless_row_gets_a_prediction_row(spark, odd_dir):
    b = full_build(spark, odd_dir)
    missing = b.removal_stages.where((F.col("removed_at") == 0) & F.col("Unit").isNull()).count()
    assert jobs.missing_unit_inference(spark, odd_dir).count() == missing


def test_clusters_read_the_rows_once(spark, scratch):
    sites = [("A", 0.0, 0.0), ("B", 50.0, 0.0), ("C", 90000.0, 0.0)]
    spark.createDataFrame(sites, "site string, easting double, northing double").write.parquet(f"{scratch}/sites")
    regions = M.site_position_clustering(spark.read.parquet(f"{scratch}/sites"), k=2)
    assert regions.inputFiles() == [] and regions.count() == 3


def test_clusters_cover_each_site_once(spark, small_dir):
    out = jobs.site_position_clustering(spark, small_dir, k=4)
    assert out.count() == out.select("site").distinct().count()
    assert out.select("cluster").distinct().count() <= 4


def test_anomaly_scores_one_row_per_clean_row(spark, small_dir):
    assert jobs.result_anomaly_model(spark, small_dir).count() == jobs.clean_full(spark, small_dir).count()


@pytest.mark.parametrize("size", [5, 9, 14])
def test_one_gross_error_in_a_small_group_is_found(spark, size):
    values = [1 + i / 100 for i in range(size - 1)] + [1e6]
    rows = [("s", "t", None, None, None, v, "f", i) for i, v in enumerate(values)]
    rows += [("s", "u", "mg/l", "Winter", None, v, "g", i) for i, v in enumerate([*values[:-1], float("inf")])]
    schema = ("`Sampling Point` string, Test string, Unit string, Season string, Date timestamp_ntz, result double, "
              "source_file string, line_no long")
    scored = M.result_anomaly_scores(spark.createDataFrame(rows, schema)).collect()
    assert len(scored) == 2 * size
    assert {(r.source_file, r.line_no) for r in scored if r.is_anomaly} == {("f", size - 1), ("g", size - 1)}


def test_stream_follows_the_file_choice_as_files_arrive(spark, scratch):
    from tidewater.streaming.running_counts import current_counts, run_test_count_stream

    def counts_after(name, rows, listing):
        df = spark.createDataFrame([(name, "t")] * rows, "source_file string, determinand_definition string")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_test_count_stream(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/out")
        files = spark.createDataFrame([(n,) for n in listing], "file_name string")
        return [r.n for r in current_counts(spark, f"{scratch}/out", files).collect()]

    assert counts_after("2020_a.csv", 2, ["2020_a.csv"]) == [2]
    assert counts_after("2020.csv", 1, ["2020_a.csv", "2020.csv"]) == [1]
    assert counts_after("2021.csv", 4, ["2020_a.csv", "2020.csv", "2021.csv"]) == [5]


def test_byte_order_mark_of_a_latin_file(spark):
    from tidewater.sources.records import record_parse

    lines = ["\ufeff@id,result".encode(), "a\u00b5,1".encode("latin-1")]
    df = spark.createDataFrame([("f.csv", i + 1, bytearray(c)) for i, c in enumerate(lines)],
                               "file_name string, record_no long, content binary")
    row = record_parse(df).first()
    assert (row.measurement_uri, row.result) == ("a\u00b5", "1")


def test_forecast_months_are_unique_per_series(spark, small_dir):
    f = jobs.monthly_mean_forecast(spark, small_dir)
    keys = ["`Sampling Point`", "Test", "Unit", "forecast_month"]
    assert f.count() == f.select(*keys).distinct().count()
    assert f.where(F.isnan("forecast_mean") | F.col("forecast_mean").isNull()).count() == 0


def test_report_set_writes_every_table(spark, small_dir):
    listing = {r["table"]: r["rows"] for r in jobs.write_report_set(spark, small_dir).collect()}
    assert listing["clean"] == jobs.clean_full(spark, small_dir).count()
    assert {"test_statistics", "qa_checks", "run_audit", "filter_funnel"} <= set(listing)


@pytest.mark.parametrize("error", [1e6, 1e8, 3e8, 1e9, 2e9, 1e10, 1e300])
def test_errors_of_any_size_are_anomalies(spark, error):
    rows = [("S", "T", "mg/l", "Winter", None, 1 + i / 100, "f", i) for i in range(13)] + [("S", "T", "mg/l", "Winter", None, error, "f", 99)]
    schema = "`Sampling Point` string, Test string, Unit string, Season string, Date timestamp_ntz, result double, source_file string, line_no long"
    assert [r.line_no for r in M.result_anomaly_scores(spark.createDataFrame(rows, schema)).collect() if r.is_anomaly] == [99]


def test_forecast_beats_the_overall_mean_on_a_held_out_year(spark, data_root):
    clean = jobs.clean_full(spark, f"{data_root}/sf0.01").select("`Sampling Point`", "Test", "Unit", "Date", "result")
    history, later = clean.where(F.year("Date") < 2023).cache(), clean.where(F.year("Date") == 2023)
    keys = ["Sampling Point", "Test", "Unit"]
    seen = later.groupBy(*[f"`{k}`" for k in keys], F.trunc("Date", "month").cast("date").alias("forecast_month")).agg(F.avg("result").alias("seen"))
    overall = history.groupBy("Test", "Unit").agg(F.avg("result").alias("overall"))
    both = M.monthly_mean_forecast(history).join(seen, [*keys, "forecast_month"]).join(overall, ["Test", "Unit"])
    share = both.select((F.abs(F.col("forecast_mean") - F.col("seen")) < F.abs(F.col("overall") - F.col("seen"))).cast("int").alias("closer"))
    got = share.agg(F.avg("closer").alias("share"), F.count("*").alias("n")).first()
    assert got.n > 20 and got.share > 0.6, got


def test_reference_sql_helper_runs(small_dir):
    assert len(duckdb_frame("SELECT count(*) AS n FROM measurements", small_dir)) == 1


def test_forecast_matches_a_brute_force_computation(spark, small_dir):
    import numpy as np

    clean = jobs.clean_full(spark, small_dir).select("`Sampling Point`", "Test", "Unit", "Date", "result").toPandas()
    clean = clean.dropna(subset=["Sampling Point", "Test", "Unit", "Date"])
    clean["year"] = clean["Date"].dt.year
    clean["month"] = clean["Date"].dt.month
    keys = ["Sampling Point", "Test", "Unit"]
    monthly = clean.groupby(keys + ["year", "month"])["result"].mean().rename("m").reset_index()
    annual = monthly.groupby(keys + ["year"])["m"].mean().rename("a").reset_index()
    want = {}
    for key, g in annual.groupby(keys):
        x, y = g["year"].astype(float).to_numpy(), g["a"].to_numpy()
        slope = float(np.cov(x, y, ddof=1)[0, 1] / np.var(x, ddof=1)) if len(x) > 2 else 0.0
        last = int(g["year"].max())
        for month, mg in monthly.merge(g[keys].drop_duplicates(), on=keys).groupby("month"):
            want[(*key, last + 1, month)] = mg["m"].mean() + slope * (last + 1 - mg["year"].mean())
    got = {(r["Sampling Point"], r["Test"], r["Unit"], r["forecast_month"].year, r["forecast_month"].month): r["forecast_mean"]
           for r in jobs.monthly_mean_forecast(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)), k
