"""Row-level rules of the build on hand-made rows: parsing, unit rules, filters, flags, dates."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tidewater.functions import parsing as P

CONTROL = {"sampling_point_label": "CONTROL SITE", "determinand_definition": "Nitrate as N", "determinand_unit": "mg/l"}


@pytest.mark.parametrize(
    "text,value",
    [("12", 12.0), (" 4.2 ", 4.2), ("-0.4", -0.4), (".5", 0.5), ("5.", 5.0), ("1.2E-3", 0.0012), ("+3", 3.0),
     ("inf", math.inf), ("-Infinity", -math.inf), ("NaN", None), ("<0.5", None), ("1,250", None), ("1d", None),
     ("0x1p3", None), ("", None), (None, None), ("-", None), ("see comment", None), ("\t7\t", 7.0)],
)
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(P.parse_number("s")).first()[0]
    assert got == value


@pytest.mark.parametrize(
    "text,value",
    [("2020-01-05T10:00:00", dt.datetime(2020, 1, 5, 10)), ("2020-01-05 10:00:00", dt.datetime(2020, 1, 5, 10)),
     ("2020-09-11T11:44:00Z", dt.datetime(2020, 9, 11, 11, 44)),
     ("2020-09-11T11:44:00.5+01:00", dt.datetime(2020, 9, 11, 11, 44, 0, 500000)),
     ("2009-02-31T09:00:00", None), ("31/12/2019 10:00", None), ("TBC", None), (None, None)],
)
def test_parse_sample_time(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(P.parse_sample_time("s")).first()[0]
    assert got == value


def test_type_patterns_respect_word_boundary(spark):
    df = spark.createDataFrame([("ANY WATERS",), ("any water",), ("SOLE TRADER",), ("CONSOLE",)], "t string")
    from tidewater.operators.cleaning import type_exclusion_regex

    got = [r[0] for r in df.select(F.col("t").rlike(type_exclusion_regex())).collect()]
    assert got == [False, True, True, True]
