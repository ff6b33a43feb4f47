"""Reference SQL (DuckDB dialect) of the cleaning build, for checking the Spark plans.

The SQL is written independently of the DataFrame code: it re-states each rule as plain SQL over
views named `measurements` and `archive_files`, sharing only the rule vocabularies. Report queries
append their own SELECT to `clean_ctes()`, whose last common table expressions are `staged`
(filtered, converted rows before deduplication) and `clean` (the final table, grid kept).
"""

from __future__ import annotations

import math

from tidewater import rules
from tidewater.functions import geo

# White space as Python's str.strip() sees it, in RE2 syntax.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER_RE = (
    rf"^{WS}*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    rf"|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)){WS}*$"
)
TIMESTAMP_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def number(x: str) -> str:
    text = f"regexp_extract({x}, {q(NUMBER_RE)}, 1)"
    return (
        f"(CASE WHEN lower({text}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) "
        f"WHEN lower({text}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) "
        f"ELSE TRY_CAST(NULLIF({text}, '') AS DOUBLE) END)"
    )


def timestamp(x: str) -> str:
    day = f"regexp_extract({x}, {q(TIMESTAMP_RE)}, 1)"
    clock = f"regexp_extract({x}, {q(TIMESTAMP_RE)}, 2)"
    return f"(CASE WHEN regexp_matches({x}, {q(TIMESTAMP_RE)}) THEN TRY_CAST({day} || ' ' || {clock} AS TIMESTAMP) END)"


def season(d: str) -> str:
    parts = " ".join(
        f"WHEN month({d}) IN ({', '.join(str(m) for m in rules.SEASON_MONTHS[s])}) THEN {q(s)}" for s in rules.SEASONS
    )
    return f"(CASE {parts} END)"


def spelled_unit(u: str) -> str:
    out = f"translate({strip(u)}, {q(rules.MICRO_SIGNS)}, {q('u' * len(rules.MICRO_SIGNS))})"
    for old, new in rules.UNIT_SPELLING_FIXES:
        out = f"replace({out}, {q(old)}, {q(new)})"
    return out


def _rule_cond(u: str, rule: rules.UnitRule) -> str:
    if rule.exact:
        return f"{u} IN {in_list(rule.sources)}"
    return f"lower({u}) IN {in_list([s.lower() for s in rule.sources])}"


def converted_unit(u: str) -> str:
    branches = " ".join(f"WHEN {_rule_cond(u, r)} THEN {q(r.target)}" for r in rules.UNIT_RULES)
    return f"(CASE {branches} ELSE {u} END)"


def converted_result(u: str, v: str) -> str:
    def scaled(r: rules.UnitRule) -> str:
        out = v
        if r.multiplier != 1.0:
            out = f"({out} * {r.multiplier!r})"
        if r.divisor != 1.0:
            out = f"({out} / {r.divisor!r})"
        return out

    branches = " ".join(f"WHEN {_rule_cond(u, r)} THEN {scaled(r)}" for r in rules.UNIT_RULES)
    return f"(CASE {branches} ELSE {v} END)"


def factor(u: str) -> str:
    branches = " ".join(f"WHEN {_rule_cond(u, r)} THEN {r.multiplier / r.divisor!r}" for r in rules.UNIT_RULES)
    return f"(CASE {branches} ELSE 1.0 END)"


def outlier(t: str, v: str) -> str:
    branches = " ".join(
        f"WHEN {t} = {q(name)} THEN coalesce({v} < {lo!r} OR {v} > {hi!r}, false)"
        for name, (lo, hi) in rules.OUTLIER_RANGES.items()
    )
    return f"(CASE {branches} ELSE false END)"


def keep_position(e: str, n: str) -> str:
    dummies = ", ".join(repr(x) for x in rules.DUMMY_NORTHINGS)
    return f"NOT coalesce({e} = {rules.DUMMY_EASTING!r} AND {n} IN ({dummies}), false)"


def keep_type(t: str) -> str:
    pattern = "(?i)(?:" + "|".join(rules.EXCLUDED_TYPE_PATTERNS) + ")"
    return f"coalesce(NOT regexp_matches({t}, {q(pattern)}) AND {t} IN {in_list(rules.WATER_TYPES)}, false)"


def keep_unit(u: str) -> str:
    return f"NOT coalesce(lower({strip(u)}) IN {in_list(rules.NON_QUANTITATIVE_UNITS)}, false)"


def keep_test(t: str) -> str:
    hits = " OR ".join(f"contains(lower({t}), {q(f.lower())})" for f in rules.NON_QUANTITATIVE_TEST_FRAGMENTS)
    return f"NOT coalesce({hits}, false)"


def test_alias(t: str) -> str:
    out = t
    for old, new in rules.TEST_ALIASES:
        out = f"replace({out}, {q(old)}, {q(new)})"
    return out


def chosen_ctes(years=rules.DEFAULT_YEARS) -> str:
    """CTEs `chosen` (year, file_name) and `raw` (chosen rows with file_year)."""
    year_values = ", ".join(f"({int(y)})" for y in sorted(set(years)))
    return f"""
chosen AS (
  SELECT year, file_name FROM (
    SELECT y.year, f.file_name,
           row_number() OVER (PARTITION BY y.year
                              ORDER BY f.file_name <> CAST(y.year AS VARCHAR) || '.csv', f.file_name) AS rk
    FROM archive_files f
    JOIN (VALUES {year_values}) AS y(year) ON substr(f.file_name, 1, 4) = CAST(y.year AS VARCHAR)
    WHERE suffix(f.file_name, '.csv')
  ) WHERE rk = 1
),
raw AS (
  SELECT m.*, CAST(c.year AS INTEGER) AS file_year FROM measurements m JOIN chosen c ON m.source_file = c.file_name
)"""


def _geo_ctes(src: str) -> tuple[str, str]:
    """CTE text converting `easting`/`northing` of `src` to lat/lon; returns (ctes, last name)."""
    a, b, f0 = geo.AIRY_A, geo.AIRY_B, geo.GRID_SCALE
    lat0, lon0, e0, n0 = geo.GRID_LAT0, geo.GRID_LON0, geo.GRID_E0, geo.GRID_N0
    e2 = 1.0 - (b * b) / (a * a)
    n = (a - b) / (a + b)
    n2, n3 = n * n, n * n * n

    def arc(lat: str) -> str:
        d, s = f"({lat} - {lat0!r})", f"({lat} + {lat0!r})"
        return (
            f"({b * f0!r} * (({1 + n + 1.25 * n2 + 1.25 * n3!r}) * {d}"
            f" - ({3 * n + 3 * n2 + 2.625 * n3!r}) * sin({d}) * cos({s})"
            f" + ({1.875 * n2 + 1.875 * n3!r}) * sin({d} * 2.0) * cos({s} * 2.0)"
            f" - ({35.0 / 24.0 * n3!r}) * sin({d} * 3.0) * cos({s} * 3.0)))"
        )

    ctes = [f"g0 AS (SELECT *, northing - {n0!r} AS g_dn, easting - {e0!r} AS g_de FROM {src})"]
    ctes.append(f"g1 AS (SELECT *, g_dn / {a * f0!r} + {lat0!r} AS g_lat0 FROM g0)")
    prev, name = "g1", "g_lat0"
    for i in range(1, geo.ARC_ITERATIONS + 1):
        ctes.append(
            f"g1_{i} AS (SELECT *, (g_dn - {arc(name)}) / {a * f0!r} + {name} AS g_lat{i} FROM {prev})"
        )
        prev, name = f"g1_{i}", f"g_lat{i}"
    lat = name
    ctes.append(
        f"g2 AS (SELECT *, tan({lat}) AS g_tan, 1.0 / cos({lat}) AS g_sec,"
        f" 1.0 - {e2!r} * sin({lat}) * sin({lat}) AS g_w FROM {prev})"
    )
    ctes.append(
        f"g3 AS (SELECT *, {a * f0!r} / sqrt(g_w) AS g_nu, {a * f0 * (1 - e2)!r} / pow(g_w, 1.5) AS g_rho FROM g2)"
    )
    ctes.append("g4 AS (SELECT *, g_nu / g_rho - 1.0 AS g_eta2, g_tan * g_tan AS g_t2 FROM g3)")
    ctes.append(
        "g5 AS (SELECT *,"
        " g_tan / (2.0 * g_rho * g_nu) AS g7,"
        " g_tan / (24.0 * g_rho * pow(g_nu, 3)) * (5.0 + 3.0 * g_t2 + g_eta2 - 9.0 * g_t2 * g_eta2) AS g8,"
        " g_tan / (720.0 * g_rho * pow(g_nu, 5)) * (61.0 + 90.0 * g_t2 + 45.0 * g_t2 * g_t2) AS g9,"
        " g_sec / g_nu AS g10,"
        " g_sec / (6.0 * pow(g_nu, 3)) * (g_nu / g_rho + 2.0 * g_t2) AS g11,"
        " g_sec / (120.0 * pow(g_nu, 5)) * (5.0 + 28.0 * g_t2 + 24.0 * g_t2 * g_t2) AS g12,"
        " g_sec / (5040.0 * pow(g_nu, 7)) * (61.0 + 662.0 * g_t2 + 1320.0 * g_t2 * g_t2 + 720.0 * g_t2 * g_t2 * g_t2) AS g12a"
        " FROM g4)"
    )
    ctes.append(
        f"g6 AS (SELECT *, {lat} - g7 * pow(g_de, 2) + g8 * pow(g_de, 4) - g9 * pow(g_de, 6) AS g_phi,"
        f" {lon0!r} + g10 * g_de - g11 * pow(g_de, 3) + g12 * pow(g_de, 5) - g12a * pow(g_de, 7) AS g_lam FROM g5)"
    )
    ctes.append(f"g7c AS (SELECT *, {a!r} / sqrt(1.0 - {e2!r} * sin(g_phi) * sin(g_phi)) AS g_nu0 FROM g6)")
    ctes.append(
        f"g8c AS (SELECT *, g_nu0 * cos(g_phi) * cos(g_lam) AS g_x, g_nu0 * cos(g_phi) * sin(g_lam) AS g_y,"
        f" {1.0 - e2!r} * g_nu0 * sin(g_phi) AS g_z FROM g7c)"
    )
    s1 = 1.0 + geo.HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in geo.HELMERT_R)
    tx, ty, tz = geo.HELMERT_T
    ctes.append(
        f"g9c AS (SELECT *, {tx!r} + {s1!r} * g_x - {rz!r} * g_y + {ry!r} * g_z AS g_x2,"
        f" {ty!r} + {rz!r} * g_x + {s1!r} * g_y - {rx!r} * g_z AS g_y2,"
        f" {tz!r} - {ry!r} * g_x + {rx!r} * g_y + {s1!r} * g_z AS g_z2 FROM g8c)"
    )
    wa = geo.WGS84_A
    wf = 1.0 / geo.WGS84_INV_F
    wb = wa * (1.0 - wf)
    we2 = 2.0 * wf - wf * wf
    wep2 = (wa * wa - wb * wb) / (wb * wb)
    ctes.append("g10c AS (SELECT *, sqrt(g_x2 * g_x2 + g_y2 * g_y2) AS g_p, atan2(g_y2, g_x2) AS g_lon FROM g9c)")
    ctes.append(f"g11c AS (SELECT *, atan2(g_z2 * {wa!r}, g_p * {wb!r}) AS g_th FROM g10c)")
    scale = repr(10.0 ** geo.OUTPUT_DECIMALS)
    ctes.append(
        f"g12c AS (SELECT *, CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN round_even(degrees(atan2("
        f"g_z2 + {wep2 * wb!r} * pow(sin(g_th), 3), g_p - {we2 * wa!r} * pow(cos(g_th), 3))) * {scale}, 0) / {scale} END"
        f" AS latitude, CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN"
        f" round_even(degrees(g_lon) * {scale}, 0) / {scale} END AS longitude FROM g11c)"
    )
    return ",\n".join(ctes), "g12c"


def clean_ctes(mode: str = "full", years=rules.DEFAULT_YEARS, min_test_count: int = rules.DEFAULT_MIN_TEST_COUNT) -> str:
    """'WITH ...' text defining chosen, raw, shaped, staged, clean (no final SELECT).

    `clean` columns: "Sampling Point", "Type", "Date", "Test", "result", "Unit", "Season",
    "SourceYear", outlier_flag, sampling_point_region, "Latitude", "Longitude", "Easting",
    "Northing", source_file, line_no, file_year.
    """
    if mode == "electrochemistry":
        test_filter = f"test IN {in_list(rules.ELECTROCHEMISTRY_PANEL)}"
    elif min_test_count > 0:
        test_filter = (
            "test IN (SELECT determinand_definition FROM raw WHERE determinand_definition IS NOT NULL"
            f" GROUP BY determinand_definition HAVING count(*) >= {int(min_test_count)})"
        )
    else:
        test_filter = "true"
    geo_ctes, geo_last = _geo_ctes("deduplicated")
    return f"""WITH {chosen_ctes(years)},
shaped AS (
  SELECT source_file, line_no, file_year, sampling_point_label AS sp, {timestamp('sample_date_time')} AS date,
         material_type AS type, determinand_definition AS test, determinand_unit AS unit, result AS result_text,
         {number('easting')} AS easting, {number('northing')} AS northing, sampling_point_region
  FROM raw
),
filtered AS (
  SELECT *, {spelled_unit('unit')} AS u0, {number('result_text')} AS v0 FROM shaped
  WHERE {keep_position('easting', 'northing')} AND {keep_type('type')} AND {keep_unit('unit')}
    AND {keep_test('test')} AND {test_filter} AND {number('result_text')} IS NOT NULL
),
staged AS (
  SELECT source_file, line_no, file_year, sp, date, type, {test_alias('test')} AS test,
         {converted_unit('u0')} AS unit, {converted_result('u0', 'v0')} AS result,
         {season('date')} AS season, CAST(coalesce(year(date), file_year) AS BIGINT) AS source_year,
         easting, northing, sampling_point_region, unit AS raw_unit
  FROM filtered
),
deduplicated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, sp, type, test ORDER BY file_year, line_no) AS rn FROM staged
  ) WHERE rn = 1
),
{geo_ctes},
clean AS (
  SELECT sp AS "Sampling Point", type AS "Type", date AS "Date", test AS "Test", result AS "result",
         unit AS "Unit", season AS "Season", source_year AS "SourceYear",
         {outlier('test', 'result')} AS outlier_flag, sampling_point_region,
         latitude AS "Latitude", longitude AS "Longitude", easting AS "Easting", northing AS "Northing",
         source_file, line_no, file_year
  FROM {geo_last}
)
"""


CLEAN_COLUMNS = (
    '"Sampling Point", "Type", "Date", "Test", "result", "Unit", "Season", "SourceYear", outlier_flag, '
    'sampling_point_region, "Latitude", "Longitude", source_file, line_no, file_year'
)

# The clean table of a full-mode build with default settings.
CLEAN_FULL_SQL = clean_ctes("full") + f"SELECT {CLEAN_COLUMNS} FROM clean"

# The clean table of an electrochemistry-mode build with default settings.
CLEAN_ELECTROCHEMISTRY_SQL = clean_ctes("electrochemistry") + f"SELECT {CLEAN_COLUMNS} FROM clean"
