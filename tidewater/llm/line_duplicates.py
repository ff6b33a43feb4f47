"""Remove lines that repeat across documents, also when they differ by an edit or so.

A line of n characters is cut into EDITS + 1 segments. Another line within EDITS edits of it must hold one
of these segments unchanged and near the same place, so every line looks up the substrings that could be
such a segment of a line of its own length or up to EDITS shorter. Lines that meet are compared by banded
edit distance inside the join, which passes on only true repeats. Everything is built-in DataFrame work.

Repeats are joined to classes. Each class keeps one line, in the document with the smallest doc_id.

Defined results: blank lines always stay; a line shorter than LEAST_CHARS repeats only when equal; a null
text stays null; a line repeated within a document is kept once; an empty table gives an empty result. Only
the named columns are read, so further columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored, stored_table

EDITS = 1
LEAST_CHARS = 20


def is_filled(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0


def text_lines(text: Column) -> Column:
    """The distinct lines of a text that are not blank."""
    return F.array_distinct(F.filter(F.split(text, "\n"), is_filled))


def line_id(line: Column) -> Column:
    return F.xxhash64(line)


def segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment i of a line of this length; the last ones take the remainder."""
    size = F.floor(length / (EDITS + 1))
    longer = length - size * (EDITS + 1)
    first_longer = EDITS + 1 - longer
    return size * i + F.greatest(F.lit(0), i - first_longer), size + F.when(i >= first_longer, 1).otherwise(0)


def segment_keys() -> tuple[list[Column], list[Column]]:
    """Keys of the line's own segments, and of all substrings that may be a segment of a repeat.

    Reads the columns `line` and `length`. A repeat may have the line's own length, so the second list holds
    the first.
    """
    length = F.col("length")

    def key(of: Column, i: int, start: Column, size: Column) -> Column:
        return F.xxhash64(of, F.lit(i), F.substring("line", (start + 1).cast("int"), size.cast("int")))

    own = [key(length, i, *segment(length, i)) for i in range(EDITS + 1)]
    probes = []
    for shorter in range(EDITS + 1):
        other = length - shorter
        for i in range(EDITS + 1):
            start, size = segment(other, i)
            # i edits at most lie before the segment, and EDITS - i behind it
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1):
                probes.append(key(other, i, start + shift, size))
    return own, probes


def different_lines(lines: DataFrame) -> DataFrame:
    """One row per different line: its first document, how often it occurs, and its keys (none if short)."""
    _, probes = segment_keys()
    keys = {f"key{i}": F.when(F.col("length") >= LEAST_CHARS, key) for i, key in enumerate(probes)}
    return lines.select("doc_id", "id", *[key.alias(name) for name, key in keys.items()]).groupBy("id").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("n"), *[F.max(name).alias(name) for name in keys]
    )


def repeated_pairs(lines: DataFrame, different: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of different lines that are at most EDITS edits apart."""
    names = [c for c in different.columns if c.startswith("key")]
    keyed = different.where(F.col(names[0]).isNotNull()).select("id", F.explode(F.array_distinct(F.array(*names))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # both tables are written, so that the joins with them are planned by their true sizes
    shared = stored_table(shared.select("key"))
    met = stored_table(keyed.join(shared, "key", "left_semi").select("id").distinct())
    near = stored(lines.select("id", "line", "length").join(met, "id", "left_semi").dropDuplicates(["id"]))
    own, probes = segment_keys()
    index = near.select(F.col("id").alias("a"), F.col("line").alias("left"), F.explode(F.array(*own)).alias("key"))
    probe = near.select(
        F.col("id").alias("b"), F.col("line").alias("right"), F.explode(F.array_distinct(F.array(*probes))).alias("key")
    )
    alike = F.levenshtein("left", "right", EDITS) >= 0
    return index.join(probe, (index.key == probe.key) & (F.col("a") != F.col("b")) & alike).select("a", "b").distinct()


def dedup_lines(documents: DataFrame) -> DataFrame:
    """One row per document: its text without repeated lines, its lines and how many were removed."""
    texts = documents.select("doc_id", "text")
    lines = texts.select("doc_id", F.explode(text_lines(F.col("text"))).alias("line")).select(
        "doc_id", line_id(F.col("line")).alias("id"), "line", F.length("line").alias("length")
    )
    owners = stored(different_lines(lines))
    classes = stored(connected_components(repeated_pairs(lines, owners)))
    keepers = (
        classes.join(owners, "id").groupBy("component").agg(F.min(F.struct("owner", "id")).alias("keeper"))
    )
    kept_as = classes.join(keepers, "component").select("id", "keeper")
    repeated = owners.join(kept_as, "id", "left").where("n > 1 or keeper is not null").select(
        "id", F.coalesce(F.col("keeper.owner"), F.col("owner")).alias("keeper_doc"),
        F.coalesce(F.col("keeper.id"), F.col("id")).alias("keeper_id"),
    )
    dropped = (
        lines.select("doc_id", "id")
        .join(repeated, "id")
        .where((F.col("doc_id") != F.col("keeper_doc")) | (F.col("id") != F.col("keeper_id")))
        .groupBy("doc_id")
        .agg(F.collect_set("id").alias("dropped"))
    )
    # a line stays if it is blank, or not dropped and the first of its kind in the document
    split = texts.join(dropped, "doc_id", "left").select(
        "doc_id", F.coalesce("dropped", F.array().cast("array<bigint>")).alias("dropped"),
        F.split("text", "\n").alias("every"), F.size(text_lines(F.col("text"))).alias("n_different"),
    )
    again = F.size(F.filter("every", is_filled)) > F.col("n_different")
    untouched = (F.size("dropped") == 0) & ~F.col("again")
    left = F.filter(
        "every",
        lambda line, i: ~is_filled(line)
        | (
            ~F.array_contains("dropped", line_id(line))
            & (~F.col("again") | (F.array_position("every", line) == i + 1))
        ),
    )
    cleaned = split.withColumn("again", again).withColumn("left", F.when(untouched, F.col("every")).otherwise(left))
    return cleaned.select(
        "doc_id", F.array_join("left", "\n").alias("text"),
        F.coalesce(F.size("every"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("every") - F.size("left"), F.lit(0)).cast("long").alias("n_removed"),
    )
