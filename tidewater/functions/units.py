"""Unit spelling, test aliases and unit conversion as Column expressions.

The conversion is one CASE expression per output column, and both the new unit and the new
result are computed from the unit as it was before conversion. Because no rule's output unit
matches another rule, one CASE gives the same rows as applying the rules one after another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater import rules
from tidewater.functions.parsing import as_column, strip_space


def unit_spelling(unit: Column | str) -> Column:
    """Strip white space, write micro signs as 'u' and fix conductivity spellings."""
    u = F.translate(strip_space(unit), rules.MICRO_SIGNS, "u" * len(rules.MICRO_SIGNS))
    for old, new in rules.UNIT_SPELLING_FIXES:
        u = F.replace(u, F.lit(old), F.lit(new))
    return u


def test_alias(test: Column | str, aliases: tuple[tuple[str, str], ...] = rules.TEST_ALIASES) -> Column:
    """Replace alias substrings of a test name by the standard spelling."""
    t = as_column(test)
    for old, new in aliases:
        t = F.replace(t, F.lit(old), F.lit(new))
    return t


def _rule_matches(unit: Column, rule: rules.UnitRule) -> Column:
    if rule.exact:
        return unit.isin(*rule.sources)
    return F.lower(unit).isin(*[s.lower() for s in rule.sources])


def _scaled(result: Column, rule: rules.UnitRule) -> Column:
    out = result
    if rule.multiplier != 1.0:
        out = out * F.lit(rule.multiplier)
    if rule.divisor != 1.0:
        out = out / F.lit(rule.divisor)
    return out


def converted_unit(unit: Column | str, unit_rules: tuple[rules.UnitRule, ...] = rules.UNIT_RULES) -> Column:
    """The baseline unit of an already respelled unit (unchanged when no rule matches)."""
    u = as_column(unit)
    expr = None
    for rule in unit_rules:
        cond = _rule_matches(u, rule)
        expr = F.when(cond, F.lit(rule.target)) if expr is None else expr.when(cond, F.lit(rule.target))
    return expr.otherwise(u)


def converted_result(
    unit: Column | str, result: Column | str, unit_rules: tuple[rules.UnitRule, ...] = rules.UNIT_RULES
) -> Column:
    """The result expressed in the baseline unit of an already respelled unit."""
    u, r = as_column(unit), as_column(result)
    expr = None
    for rule in unit_rules:
        cond = _rule_matches(u, rule)
        value = _scaled(r, rule)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(r)


def conversion_factor(unit: Column | str, unit_rules: tuple[rules.UnitRule, ...] = rules.UNIT_RULES) -> Column:
    """Multiplier the conversion applies to results of a respelled unit (1.0 when unchanged)."""
    u = as_column(unit)
    expr = None
    for rule in unit_rules:
        factor = F.lit(rule.multiplier / rule.divisor)
        cond = _rule_matches(u, rule)
        expr = F.when(cond, factor) if expr is None else expr.when(cond, factor)
    return expr.otherwise(F.lit(1.0))


def conversion_rule(unit: Column | str, unit_rules: tuple[rules.UnitRule, ...] = rules.UNIT_RULES) -> Column:
    """Position, from 1, of the rule that converts a respelled unit; null when none does."""
    u = as_column(unit)
    return F.coalesce(*[F.when(_rule_matches(u, rule), F.lit(i)) for i, rule in enumerate(unit_rules, start=1)])


def outlier_flag(
    test: Column | str,
    result: Column | str,
    ranges: dict[str, tuple[float, float]] = rules.OUTLIER_RANGES,
) -> Column:
    """True when the test has a plausible range and the result lies strictly outside it."""
    t, r = as_column(test), as_column(result)
    expr = None
    for name, (lo, hi) in ranges.items():
        cond = t == F.lit(name)
        value = F.coalesce((r < F.lit(lo)) | (r > F.lit(hi)), F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(False))
