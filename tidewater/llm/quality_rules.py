"""Quality rules for documents whose limits adapt to each language and source.

Every document is measured natively (words, symbols, repeated lines, repeated word windows). The
shares derived from these counts are summarised per language and source in mergeable quantile
sketches, and a document is rejected when one of its shares lies far outside the middle half of its
own group. Two fixed rules come first: too few words, or mostly repeated word windows.

Defined results: a null or blank text has no words and is rejected as too short; a null language or
source forms a group of its own; equal texts of one group get equal verdicts; an empty table gives an
empty result. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored, stored_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

#: Quartile distances beyond the quartiles at which a share counts as an outlier.
FENCE = 3.0
#: Shares taken per document, each with the least quartile distance assumed, so that a group whose
#: documents are all alike does not reject one for a trifle.
SHARES = {"symbol_share": 0.1, "duplicate_line_share": 0.2, "repeat_share": 0.1, "word_length": 1.0}


def count_features(text: Column) -> dict[str, Column]:
    """Counts that need no intermediate columns, for a text without nulls."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return {
        "words": words,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "lines": lines,
    }


def repeated_words(windows: Column) -> Column:
    """Words lying in three-word windows that occur twice or more, from the windows' hashes in order.

    Windows are sorted with their positions, so equal ones become neighbours; positions that have an
    equal neighbour are then walked in order, each adding the words its predecessor did not cover.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_positions(s: Column) -> Column:
        twin = F.filter(
            s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)
        )
        return F.sort_array(F.transform(twin, lambda x: x.i))

    # the one-element array binds the sorted windows to a name, so they are sorted once
    positions = F.transform(F.array(placed), repeated_positions)[0]
    covered = F.aggregate(
        positions,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda seen, p: F.struct(
            p.alias("last"), (seen.words + F.least(F.lit(3), p - seen.last)).alias("words")
        ),
        lambda seen: seen.words,
    )
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0).cast("long")).otherwise(covered)


def with_text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    given = documents.columns
    counted = documents.withColumns(count_features(F.coalesce(F.col(text), F.lit(""))))
    counted = counted.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(
            F.size("words") >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(
                    F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)
                ),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    })
    return counted.select(
        *given, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        repeated_words(F.col("windows")).alias("n_repeat_words"),
    )


def with_shares(counted: DataFrame) -> DataFrame:
    """Adds the shares that adapt per group; a text without words has none."""
    return counted.withColumns({
        "symbol_share": F.try_divide("n_symbols", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words")),
    })


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of every share per language and source.

    Sketches are merged map-side, so a source holding most rows costs one sketch per task. Groups are
    taken over all documents; those already rejected by the fixed rules tell nothing about the rest
    and are left out of the distribution.
    """
    sketches = measured.groupBy("lang", "source").agg(*[
        F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(s))).alias(s) for s in SHARES
    ])

    def limits(share: str, least: float) -> list[Column]:
        low = F.kll_sketch_get_quantile_double(share, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(share, F.lit(0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        known = F.kll_sketch_get_n_double(share) > 0
        return [
            F.when(known, low - reach).alias(f"{share}_low"),
            F.when(known, high + reach).alias(f"{share}_high"),
        ]

    return sketches.select("lang", "source", *[c for s, least in SHARES.items() for c in limits(s, least)])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds `kept`: past the fixed rules and within its own group's limits for every share."""
    near = measured.alias("d").join(
        limits.alias("l"),
        F.col("d.lang").eqNullSafe(F.col("l.lang")) & F.col("d.source").eqNullSafe(F.col("l.source")),
        "left",
    )
    within = F.lit(True)
    for share in SHARES:
        inside = F.col(f"d.{share}").between(F.col(f"l.{share}_low"), F.col(f"l.{share}_high"))
        within = within & F.coalesce(inside, F.lit(True))
    return near.select("d.*", (~F.col("d.base_failed") & within).alias("kept"))


def measure(documents: DataFrame) -> DataFrame:
    """Counts and shares of every document, without its text."""
    plain = documents.select("doc_id", "lang", "source", "text")
    return with_shares(with_text_counts(plain)).drop("text")


def rate_documents(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the fixed rules reject it, and whether it is kept."""
    measured = stored(measure(documents))
    return judge(measured, group_limits(measured))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with; one without doc_id always stays."""
    rejected = stored_table(rate_documents(documents).where(~F.col("kept")).select("doc_id"))
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
