"""Score documents with an n-gram model trained on the rest of them.

The model is a trie of two levels, words and the words seen before them, cut into shards by word. A shard
holds three Elias-Fano sequences: its words, pointers that add up their counts, and the preceding words,
each stored relative to its word so that the whole level is sorted. Next to each pair lies the smoothed
probability it adds, in whole steps of one byte each, or of two in shards where a gain exceeds 255 steps. A
lookup is a successor search for the word and then one for the preceding word within it.

Probabilities are smoothed towards the single words (Dirichlet): with c for counts in the training part,
P(w | v) = (c(v w) + M * P(w)) / (c(v) + M) and P(w) = (c(w) + 0.1) / (N + 0.1 * (V + 1)).

Documents whose crc32(doc_id) ends in 0 are held out of training. All are scored. Model and texts meet shard
by shard; both sides are packed and summed per batch of documents first, and words so frequent that they
would fill a shard are spread by the word before them.

Defined results: ASCII letters are lower-cased; every text ends in an end mark, which is the only token of
a null or empty one; without training documents all words are unknown; an empty table gives an empty
result. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm import monotone
from tidewater.llm.storage import stored

#: Training tokens for which a shard is made.
SHARD_TOKENS = 4_000_000
#: Weight of the single-word distribution, in tokens.
M = 2000.0
#: Steps in which log10 probabilities are stored.
STEP = 0.02

#: Key of the end mark, which also stands before each text's first word. No word has it.
END = 1

COUNTS = pa.schema({"word": pa.int64(), "n": pa.int64()})
PAIRS = pa.schema({"shard": pa.int64(), "batch": pa.int64(), "words": pa.binary(), "runs": pa.binary(), "before": pa.binary(), "n": pa.binary(), "docs": pa.binary()})
TRIE = pa.schema({"shard": pa.int64(), "words": pa.binary(), "totals": pa.binary(), "pairs": pa.binary(), "gains": pa.binary()})
#: What one shard adds to the documents of one batch, packed.
PARTIAL = pa.schema({"batch": pa.int64(), "sums": pa.binary()})
SUMS = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_known", "<u4"), ("words", "<f8"), ("gains", "<f8")])
SCORES = pa.schema({
    "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "words": pa.float64(), "gains": pa.float64()
})


def tokens(batch: pa.RecordBatch, held_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys, keys of the words before them, and each token's document, with or without held-out ones."""
    keys, docs = [], []
    texts = batch.column("text").to_pylist()
    for i, (text, out) in enumerate(zip(texts, batch.column("held_out").to_pylist())):
        if held_out or not out:
            words = (text or "").encode().lower().split()
            keys.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(2) | np.uint64(2))
            keys.append(np.array([END], np.uint64))
            docs.append(np.full(len(words) + 1, i, np.uint32))
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint32)
    key = np.concatenate(keys)
    before = np.concatenate([[np.uint64(END)], key[:-1]]) >> np.uint64(8)
    return key, before.astype(np.uint32), np.concatenate(docs)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(tokens(batch, held_out=False)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n)], schema=COUNTS)


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all last bytes, then all those before them, and so on."""
    head = bytes([values.dtype.itemsize])
    return head + zstandard.compress(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes(), 1)


def restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"<u{data[0]}")


def packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = ([x.tobytes() if isinstance(x, np.ndarray) else x for x in row] for row in rows)
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in values], schema)


def pack_tokens(
    shards: int, frequent: np.ndarray, held_out: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each batch's tokens by shard: distinct pairs with counts to train on, or every token to score.

    To score, `n` holds each token's place among the document ids in `docs`.
    """
    for batch in batches:
        word, before, doc = tokens(batch, held_out)
        ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
        number = xxhash.xxh3_64_intdigest(ids.tobytes()) >> 1
        shard = np.where(np.isin(word, frequent), before, word) % np.uint64(shards)
        order = np.lexsort((before, word, shard))
        word, before, doc, shard = word[order], before[order], doc[order], shard[order]
        rows = []
        for s in np.unique(shard):
            a, b = np.searchsorted(shard, [s, s + np.uint64(1)])
            w, v = word[a:b], before[a:b]
            if held_out:
                mine, n = np.unique(doc[a:b], return_inverse=True)
                docs = ids[mine].tobytes()
                n = n.astype(np.uint16 if len(mine) <= 2**16 else np.uint32)
            else:
                first = np.flatnonzero(np.append(True, (w[1:] != w[:-1]) | (v[1:] != v[:-1])))
                n, docs = np.diff(np.append(first, len(w))).astype(np.uint32), None
                w, v = w[first], v[first]
            start = np.flatnonzero(np.append(True, w[1:] != w[:-1]))
            runs = np.diff(np.append(start, len(w))).astype(np.uint32)
            rows.append((int(s), number, *map(squeezed, (w[start], runs, v, n)), docs))
        yield packed(rows, PAIRS)


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, runs, before, n = (restored(row[c]) for c in ("words", "runs", "before", "n"))
    return np.repeat(words, runs), before, n


def counts_of(words: np.ndarray, totals: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Training counts of words from their shard's; those of spread words are known for the whole corpus."""
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        totals = np.where(frequent[place] == words, counts[place], totals)
    return totals


def build_trie(
    frequent: np.ndarray, counts: np.ndarray, total: int, vocabulary: int, table: pa.Table
) -> pa.Table:
    """One shard of the model from its packed pairs."""
    parts = [unpacked(row) for row in table.to_pylist()]
    word, before = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    n = np.concatenate([p[2] for p in parts]).astype(np.int64)
    order = np.lexsort((before, word))
    word, before = word[order], before[order]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (before[1:] != before[:-1])))
    n, word, before = np.add.reduceat(n[order], first), word[first], before[first]
    start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    words, own = word[start], np.add.reduceat(n, start)
    rank = np.repeat(np.arange(len(words)), np.diff(np.append(start, len(word))))
    known = counts_of(words, own, frequent, counts)
    chance = (known + 0.1) / (total + 0.1 * (vocabulary + 1))
    steps = np.round(np.log10(1 + n / (M * chance[rank])) / STEP)
    row = (
        table.column("shard")[0].as_py(), monotone.encode(words), monotone.encode(np.cumsum(own)),
        monotone.encode(rank.astype(np.uint64) << np.uint64(32) | before),
        steps.astype(np.min_scalar_type(int(steps.max()))),
    )
    return pa.Table.from_batches([packed([row], TRIE)])


def look_up(frequent: np.ndarray, counts: np.ndarray, texts: pa.Table, trie: pa.Table) -> pa.Table:
    """Per batch, the sums of its documents over the tokens that one shard knows about."""
    model = (trie.to_pylist() or [None])[0]
    if model:
        levels = {c: monotone.Monotone(model[c]) for c in ("words", "totals", "pairs")}
        gains = np.frombuffer(model["gains"], f"u{len(model['gains']) // levels['pairs'].n}")
        own = np.diff(levels["totals"].values().astype(np.int64), prepend=0)
    out = []
    for row in texts.to_pylist():
        word, before, place = unpacked(row)
        ids = np.frombuffer(row["docs"], np.int64)
        count, gain = np.zeros(len(word), np.int64), np.zeros(len(word))
        if model:
            rank, found = levels["words"].successor(word)
            count[found] = own[rank[found]]
            wanted = rank[found].astype(np.uint64) << np.uint64(32) | before[found]
            pair, seen = levels["pairs"].successor(wanted)
            gain[np.flatnonzero(found)[seen]] = gains[pair[seen]] * STEP
        # a spread word may follow one that it never followed in training, so its shard need not hold it
        count = counts_of(word, count, frequent, counts)
        # each word but the end mark is also what stands before the next token
        gain -= np.where(word == END, 0, np.log10(1 + count / M))
        sums = [np.bincount(place, x, len(ids)) for x in (count > 0, np.log10(count + 0.1), gain)]
        packed_sums = np.empty(len(ids), SUMS)
        for name, values in zip(SUMS.names, (ids, np.bincount(place, minlength=len(ids)), *sums)):
            packed_sums[name] = values
        out.append({"batch": row["batch"], "sums": zstandard.compress(packed_sums.tobytes(), 1)})
    return pa.Table.from_pylist(out, PARTIAL)


def add_up(table: pa.Table) -> pa.Table:
    """The documents of one batch with their sums over all shards."""
    parts = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), SUMS) for x in table.column("sums")])
    ids, place = np.unique(parts["doc_id"], return_inverse=True)
    totals = [np.bincount(place, parts[name]) for name in SUMS.names[1:]]
    return pa.Table.from_arrays([pa.array(x).cast(f.type) for x, f in zip((ids, *totals), SCORES)], schema=SCORES)


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document: token counts, and its log10 probability by single words and by the model."""
    texts = documents.select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out")
    )
    counted = texts.mapInArrow(count_words, from_arrow_schema(COUNTS)).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted)
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    shards = size.n // SHARD_TOKENS + 1
    # at most four words per shard can be this frequent
    spread = vocabulary.where(F.col("n") > size.n / (4 * shards)).orderBy("word").collect() if shards > 1 else []
    frequent = np.array([r.word for r in spread], np.uint64)
    counts = np.array([r.n for r in spread], np.int64)
    ends = vocabulary.where(F.col("word") == END).first()

    def tokens_by_shard(held_out: bool) -> DataFrame:
        pack = partial(pack_tokens, shards, frequent, held_out)
        return texts.mapInArrow(pack, from_arrow_schema(PAIRS)).groupBy("shard")

    def build(table: pa.Table) -> pa.Table:
        return build_trie(frequent, counts, size.n, size.words, table)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return look_up(frequent, counts, left, right)

    model = tokens_by_shard(held_out=False).applyInArrow(build, from_arrow_schema(TRIE))
    scored = tokens_by_shard(held_out=True).cogroup(model.groupBy("shard")).applyInArrow(
        score, from_arrow_schema(PARTIAL)
    )
    sums = scored.groupBy("batch").applyInArrow(add_up, from_arrow_schema(SCORES))
    whole = math.log10(size.n + 0.1 * (size.words + 1))
    base = F.col("words") - F.col("n_tokens") * whole
    start = math.log10(1 + (ends.n if ends else 0) / M)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return sums.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(size.n).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gains") - start).alias("score"),
    )
