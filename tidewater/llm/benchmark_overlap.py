"""Find passages of benchmark questions and answers in documents.

Every run of ten consecutive words of a benchmark item is a pattern (an item of fewer words is one
pattern). All patterns form one Aho-Corasick automaton, which reads each document's normalised text
once; hits are mapped back to the characters of the original text.

Defined results: a null or wordless text has no words and no hits; a null or wordless item has no
pattern; an item without an id is searched for but not listed; repeated items count once; an empty
benchmark hits nothing. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import filter_rows, map_rows

WINDOW = 10
#: Benchmark characters held by one automaton; a larger benchmark is searched in several parts.
PART_CHARS = 4_000_000

#: ASCII letters (lower-cased), digits and every byte of a non-ASCII character make words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

Patterns = dict[str, tuple[int, list[str]]]


def normalised(text: str | None) -> str:
    """Lower-cased words, each with a space before and after; one character per UTF-8 byte."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def item_patterns(items: list[tuple[object, str | None]]) -> Patterns:
    """Normalised windows of all items, each with its word count and the items that hold it."""
    patterns: Patterns = {}
    for item_id, text in items:
        words = [w for w in normalised(text).split(" ") if w]  # other white space can be part of a character
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            window = words[i : i + WINDOW]
            _, owners = patterns.setdefault(f" {' '.join(window)} ", (len(window), []))
            if item_id is not None and str(item_id) not in owners:
                owners.append(str(item_id))
    return patterns


@lru_cache(maxsize=1)
def automaton(patterns: Broadcast) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for pattern, owners in patterns.value.items():
        machine.add_word(pattern, owners)
    machine.make_automaton()
    return machine


def find_hits(patterns: Broadcast, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Words in the text, merged ranges of hit words (end exclusive), and the items found."""
    plain = normalised(text)
    ranges: list[tuple[int, int]] = []
    items: set[str] = set()
    if plain and patterns.value:
        word = seen = 0  # words that end before position `seen`
        for end, (length, owners) in automaton(patterns).iter(plain):
            word += plain.count(" ", seen, end)
            seen = end
            start = word - length
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (min(start, ranges[-1][0]), max(word, ranges[-1][1]))
            else:
                ranges.append((start, word))
            items.update(owners)
    return max(0, plain.count(" ") - 1), ranges, items


def describe(patterns: Broadcast, row: dict) -> dict:
    n_words, ranges, items = find_hits(patterns, row["text"])
    spans = []
    if ranges:
        words = [m.span() for m in WORD.finditer(row["text"])]
        spans = [{"start": words[a][0], "end": words[b - 1][1]} for a, b in ranges]
    return {
        "doc_id": row["doc_id"], "n_words": n_words,
        "ranges": [{"first": a, "stop": b} for a, b in ranges],
        "items": sorted(items), "spans": spans,
    }


def benchmark_parts(benchmark: DataFrame) -> list[Broadcast]:
    """The benchmark's patterns in parts of bounded size, each ready to use on every executor."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PART_CHARS + 1
    share = F.pmod(F.xxhash64("text"), F.lit(parts))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(item_patterns([tuple(r) for r in items.where(share == part).toLocalIterator()]))
        for part in range(parts)
    ]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, the benchmark items found and the original spans."""
    plain = documents.select("doc_id", "text")
    schema = (
        "doc_id bigint, n_words bigint, ranges array<struct<first:bigint,stop:bigint>>, "
        "items array<string>, spans array<struct<start:bigint,end:bigint>>"
    )
    found = [map_rows(plain, partial(describe, part), schema) for part in benchmark_parts(benchmark)]
    hits = found[0]
    if len(found) > 1:
        for other in found[1:]:
            hits = hits.unionByName(other)
        hits = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("ranges", "items", "spans")],
        )
    hit_words = F.aggregate(
        F.sort_array("ranges"),
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("hit")),
        lambda seen, r: F.struct(
            F.greatest(seen.stop, r.stop).alias("stop"),
            (seen.hit + F.greatest(F.lit(0), r.stop - F.greatest(seen.stop, r["first"]))).alias("hit"),
        ),
        lambda seen: seen.hit,
    )
    return hits.select(
        "doc_id", "n_words", hit_words.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"), "spans",
    )


def is_clean(patterns: Broadcast, row: dict) -> bool:
    return not find_hits(patterns, row["text"])[1]


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with."""
    for part in benchmark_parts(benchmark):
        documents = filter_rows(documents, partial(is_clean, part), ["text"])
    return documents
