"""Which unit conversions a clean table went through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions.parsing import parse_number
from tidewater.functions.units import conversion_rule, unit_spelling


def conversion_usage(clean: DataFrame) -> DataFrame:
    """One row per conversion rule: clean rows it converted, and their value range before and after.

    `clean` also carries `reported_unit` and `reported_result`, the raw texts. Rules are numbered U1, U2, ...
    in the order they are tried; a rule that converted nothing has 0 rows and no ranges.
    """
    used = clean.select(
        conversion_rule(unit_spelling("reported_unit")).alias("number"),
        parse_number("reported_result").alias("before"), F.col("result").alias("after"),
    ).where(F.col("number").isNotNull())
    ranges = [f(c).alias(f"{name}_{c}") for c in ("before", "after") for name, f in (("min", F.min), ("max", F.max))]
    used = used.groupBy("number").agg(F.count("*").alias("rows"), *ranges)
    catalog = clean.sparkSession.createDataFrame(
        [(i, f"U{i}", ", ".join(r.sources), r.target) for i, r in enumerate(rules.UNIT_RULES, start=1)],
        "number int, rule string, from_unit string, to_unit string",
    )
    return catalog.join(used, "number", "left").select(
        "rule", "from_unit", "to_unit", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "min_before", "max_before", "min_after", "max_after",
    )
