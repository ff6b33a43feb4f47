"""The corpus pipeline as a chain, and operators on tables with further columns (all texts are made up)."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (
    benchmark_overlap,
    language_model,
    line_duplicates,
    near_duplicates,
    pseudonyms,
    quality_rules,
    secret_spans,
    source_mixing,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 8))) for _ in range(n)]


def test_each_stage_acts_on_what_the_one_before_it_kept(spark, scratch):
    rng = random.Random(11)
    good = {i: words(rng, rng.randrange(150, 250)) for i in range(1, 41)}
    item = words(rng, 20)
    planted = {
        50: good[3], 51: [*good[4][:-1], "changed"],  # an exact and a near copy
        60: [*words(rng, 80), *item, *words(rng, 80)],  # a benchmark passage
        70: words(rng, 10), 71: ["same", "words", "again"] * 60, 72: [],  # too short, repeated, empty
        # the copy with the smaller id is rejected for its length alone, so the next stage never sees it
        0: good[5][:20],
    }
    rows = [(i, " ".join(w), "en", "web" if i % 4 else "books", 0) for i, w in (good | planted).items()]
    rows.append((73, None, None, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == set(good) | {50, 51, 60}
    assert kept[1] == set(good) | {60} and kept[2] == kept[3] == set(good)

    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in tokens} == set(good) and len(tokens) == len(good)
    at = 0
    for r in sorted(tokens, key=lambda r: r.start):
        assert r.start == at and r.n_tokens > 1
        at += r.n_tokens


CLASHING = ("id", "line", "length", "words", "lines", "n_words", "kept", "row", "slot", "place", "dropped", "every", "band", "kinds", "hits")


def test_further_columns_change_nothing(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 60)) + "\n" + " ".join(words(rng, 20)) for _ in range(12)]
    documents = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate([*texts, texts[0], None, ""])], SCHEMA)
    wider = documents.withColumns({name: F.lit("x") for name in CLASHING})
    items = spark.createDataFrame([("q", texts[1][:80])], "item_id string, text string")
    for operator in (
        near_duplicates.group_near_duplicates, line_duplicates.dedup_lines, language_model.score_documents,
        quality_rules.rate_documents, source_mixing.schedule_sources, secret_spans.find_secret_spans,
        lambda d: pseudonyms.pseudonymise(d, b"made-up key for this test"),
        lambda d: benchmark_overlap.find_benchmark_passages(d, items),
    ):
        expected = operator(documents)
        got = operator(wider).select(expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("size", [0, 300_000])
def test_empty_tables_and_very_long_texts(spark, size):
    key, item = b"made-up key for this test", "one two three four five six seven eight nine ten"
    rows = [(1, "word " * size + item + " jo.doe@mail.example.org", "en", "web", 0)] if size else []
    documents = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    hits = benchmark_overlap.find_benchmark_passages(documents, items).collect()
    assert [(r.n_hit, r.contaminated) for r in hits] == [(10, True)] * len(rows)
    hidden = pseudonyms.pseudonymise(documents, key).collect()
    assert len(hidden) == len(rows) and not any("jo.doe" in r.text for r in hidden)
