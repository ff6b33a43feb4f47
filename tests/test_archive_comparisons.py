"""Slashed dates, unread yearly files, correlated tests and neighbouring sites (all rows are made up for the tests)."""

import datetime as dt
from tidewater.operators.correlations import test_correlations as correlate
from tidewater.operators.slash_dates import slash_date_recovery
from tidewater.operators.spatial import site_against_neighbours
from tidewater.operators.unread_files import year_file_differences

SLASHED = [
    ("a.csv", "25/12/2009 09:30"), ("a.csv", "3/4/2009 10:00"), ("a.csv", "12/25/2009 10:00"), ("a.csv", "31/01/2009 23:59"),
    ("b.csv", "12/25/2009 09:30"), ("b.csv", "03/04/2009 24:00"), ("b.csv", "03/04/2009 10:00"),
    ("c.csv", "03/04/2009 10:00"), ("c.csv", "03/04/0000 10:00"), ("c.csv", "03/04/2009 10:00\n"), ("c.csv", None), ("c.csv", "2009-04-03 10:00:00"),
]


def test_correlations_rank_ties_and_infinite_results(spark):
    values = {"A": [1.0, 2.0, 2.0, float("inf")], "B": [9.0, 5.0, 5.0, 1.0], "C": [3.0, 3.0, 3.0, 3.0]}
    rows = [("S", "RIVER", dt.datetime(2020, 1, day + 1), test, "mg/l", v) for test, vs in values.items() for day, v in enumerate(vs)]
    rows += [(None, "RIVER", dt.datetime(2020, 1, 1), "D", "mg/l", 1.0), ("S", "RIVER", None, "D", "mg/l", 1.0)]
    clean = spark.createDataFrame(rows, "`Sampling Point` string, Type string, Date timestamp_ntz, Test string, Unit string, result double")
    got = {(r.test_a, r.test_b): (r.n, r.rho and round(r.rho, 12)) for r in correlate(clean).collect()}
    assert got == {("A", "B"): (4, -1.0), ("A", "C"): (4, None), ("B", "C"): (4, None)}


def test_neighbours_are_other_sites_with_the_same_quantity(spark):
    rows = [
        ("SITE  1", 0.0, 1.0), ("SITE 1 ", 0.0, 3.0), ("NEAR", 6000.0, 10.0), ("FAR", 10000.0, 20.0), ("NONE", 20000.1, 5.0),
        ("LOST", None, 7.0),
    ]
    clean = spark.createDataFrame(
        [(s, e, e and 0.0, "RIVER", "T", "mg/l", v, 2020, i) for i, (s, e, v) in enumerate(rows)],
        "`Sampling Point` string, Easting double, Northing double, Type string, Test string, Unit string, result double, file_year int, line_no long",
    )
    got = {r.sampling_point: (r["median"], r.neighbours, r.neighbour_median) for r in site_against_neighbours(clean).collect()}
    assert got == {"SITE 1": (2.0, 2, 15.0), "NEAR": (10.0, 2, 11.0), "FAR": (20.0, 2, 6.0), "NONE": (5.0, 0, None)}


def test_sites_meet_without_reading_the_rows_again(spark, scratch):
    columns = "`Sampling Point` string, Easting double, Northing double, Type string, Test string, Unit string, result double, file_year int, line_no long"
    rows = [(s, e, 0.0, "RIVER", "T", "mg/l", 1.0, 2020, i) for i, (s, e) in enumerate([("A", 0.0), ("B", 50.0), ("C", 90000.0)])]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/clean")
    clean = spark.read.parquet(f"{scratch}/clean")
    found = site_against_neighbours(clean)
    assert found.inputFiles() == [] and [r.neighbours for r in found.orderBy("sampling_point").collect()] == [1, 1, 0]
