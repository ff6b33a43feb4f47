"""Column builders that turn raw archive text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
are pushed below joins and shuffles by the optimizer. None raises on bad input: text that does not
parse becomes null, as a reader that coerces errors would give.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater import rules

# White space as str.strip() sees it: Unicode spaces, line and paragraph separators, tabs and the
# ASCII information separators.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a decimal number with exponent can consist of, and the spellings of infinity.
_NUMBER_CHARS = "0123456789+-.eE"
_INFINITIES = ("inf", "+inf", "infinity", "+infinity")
_NEG_INFINITIES = ("-inf", "-infinity")

# ISO-like sample times: date, 'T' or space, time with optional fraction, optional zone suffix.
_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces, ...)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def single_spaced(c: Column | str) -> Column:
    """Text without outer white space, each inner run of it as one space."""
    return F.regexp_replace(strip_space(c), f"[{WHITE_SPACE}]+", " ")


def null_if_token(c: Column | str, tokens: tuple[str, ...] = rules.NULL_TOKENS) -> Column:
    """Turn the text a CSV reader treats as missing (empty, 'NA', 'NaN', ...) into null."""
    col = as_column(c)
    return F.when(~col.isin(*tokens), col)


def parse_number(c: Column | str) -> Column:
    """Parse numeric text to double; anything else is null.

    Accepts signed decimals with optional exponent and signed infinities ('inf', 'Infinity'),
    after stripping white space. Rejects what a lenient cast would take: 'NaN', '1d', '0x1p3',
    '1,250', '<0.5'. NaN can therefore never come out. Text made only of digits, signs, points and
    exponent letters is cast (the cast rejects malformed arrangements such as '1-2' or '1e'); no
    regular expression runs per row.
    """
    text = strip_space(c)
    plain = (F.translate(text, _NUMBER_CHARS, "") == F.lit("")) & (text != F.lit(""))
    lowered = F.lower(text)
    return (
        F.when(plain, text.try_cast("double"))
        .when(lowered.isin(*_INFINITIES), F.lit(float("inf")))
        .when(lowered.isin(*_NEG_INFINITIES), F.lit(float("-inf")))
    )


def parse_sample_time(c: Column | str) -> Column:
    """Parse a sample time to a timestamp without zone; other forms and impossible dates are null.

    Accepts 'YYYY-MM-DDTHH:MM:SS' and 'YYYY-MM-DD HH:MM:SS', optionally with fractional seconds
    and a trailing 'Z' or offset. The zone suffix is ignored, so the wall time is kept.
    """
    col = as_column(c)
    day = F.regexp_extract(col, _TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(col, _TIMESTAMP_PATTERN, 2)
    return F.when(col.rlike(_TIMESTAMP_PATTERN), F.concat(day, F.lit("T"), clock).try_cast("timestamp_ntz"))


def season(date: Column | str) -> Column:
    """Meteorological season of a timestamp's month; null when the timestamp is null."""
    month = F.month(as_column(date))
    expr = None
    for name in rules.SEASONS:
        cond = month.isin(*rules.SEASON_MONTHS[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_ordinal(season_col: Column | str) -> Column:
    """1-based position of a season in Winter, Spring, Summer, Autumn (for sorting)."""
    return F.array_position(F.array(*[F.lit(s) for s in rules.SEASONS]), as_column(season_col))


def source_year(date: Column | str, file_year: Column | str) -> Column:
    """Year of the sample, or the year of the file it was filed under when the date is unknown."""
    return F.coalesce(F.year(as_column(date)), as_column(file_year)).cast("long")


def file_name_year(file_name: Column | str) -> Column:
    """The four leading digits of an archive file name as an int (null if it has none)."""
    return F.regexp_extract(as_column(file_name), r"^([0-9]{4})", 1).try_cast("int")


def round_half_even_4(c: Column | str) -> Column:
    """Round to four decimals, ties to even on the scaled binary value (as numpy does)."""
    return F.rint(as_column(c) * F.lit(10000.0)) / F.lit(10000.0)


def is_finite(number: Column) -> Column:
    """Whether a number is neither missing, NaN nor infinite."""
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))
