"""Group documents whose sets of word shingles are nearly equal.

1. Every document's shingle set is sketched by MinHash, one byte per minimum. Documents with the same set
   go on as one.
2. The bytes are cut into bands. Documents that agree in a whole band are candidates.
3. Candidates are compared a batch of minima at a time. A pair is dropped as soon as the chance that its
   similarity still reaches the threshold, given the matches so far, falls below MISS.
4. The pairs left are confirmed on their full shingle sets, and confirmed links joined to groups.

A band shared by many documents would give a pair for each two of them. Instead all are first compared
with the band's smallest document. Only documents that this leaves in different groups are then compared
with each other, block by block, and only pairs that join two groups are passed on. A large group of
copies so costs as many comparisons as it has members, yet every link between groups is tried.

Defined results: ASCII letters are lower-cased; a text of fewer words than a shingle is one shingle; a null
or wordless text has no shingles and is alone; equal texts are one group; an empty table gives an empty
result. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import meeting_blocks, with_pools
from tidewater.llm.components import connected_components
from tidewater.llm.rows import map_rows
from tidewater.llm.storage import stored, stored_table

#: Minima in a band.
ROWS = 7
#: Chance that a pair right at the threshold shares no band, and that one is dropped wrongly.
MISS = 1e-5
#: Minima compared before a pair is judged again.
BATCH = 32
#: Documents compared with each other at once.
BLOCK = 256
#: Shingles hashed at once, which bounds the memory a very long document takes.
CHUNK = 2_000


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at the threshold shares one with a chance of 1 - MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold**ROWS))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `words` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):  # the order of the words counts, as each step multiplies what came before
        mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minima(shingles: np.ndarray, count: int) -> bytes:
    """The last byte of the least value of the set under each of `count` hash functions."""
    factors, terms = np.random.default_rng(7).integers(2**32, size=(2, count, 1), dtype=np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(16)).astype(np.uint32)
    for at in range(0, len(values), CHUNK):
        hashed = values[at : at + CHUNK] * (factors | 1) + terms
        np.minimum(least, hashed.min(axis=1), out=least)
    return least.astype(np.uint8).tobytes()


def sketch(words: int, count: int, row: dict) -> dict:
    shingles = shingle_set(row["text"], words)
    return {
        "doc_id": row["doc_id"], "n_shingles": len(shingles),
        "set_id": xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None,
        "signature": minima(shingles, count) if len(shingles) else None,
    }


def least_matches(compared: int, threshold: float) -> int:
    """Fewest matches among the compared minima that leave a chance of MISS to reach the threshold.

    With every similarity equally likely beforehand, m matches of n leave the similarity distributed as
    Beta(m + 1, n - m + 1), which exceeds t as often as n + 1 draws of chance t succeed at most m times.
    """
    n, chance = compared + 1, 0.0
    for m in range(n + 1):
        chance += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= MISS:
            return m
    return n


class SignatureJudge:
    """Compares signatures batch by batch and drops pairs that can no longer be similar."""

    def __init__(self, threshold: float, count: int) -> None:
        self.count = count
        self.steps = [*range(BATCH, count, BATCH), count]
        self.needed = [least_matches(n, threshold) for n in self.steps]

    def matrix(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.count)

    def likely(self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which of the pairs (left[i], right[j]) leave the threshold within reach."""
        alive, matches = np.arange(len(i)), np.zeros(len(i), int)
        for start, stop, least in zip([0, *self.steps], self.steps, self.needed):
            same = left[i[alive], start:stop] == right[j[alive], start:stop]
            matches[alive] += np.count_nonzero(same, axis=1)
            alive = alive[matches[alive] >= least]
        return alive


def likely_pairs(threshold: float, count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures leave the threshold within reach."""
    judge = SignatureJudge(threshold, count)
    for batch in batches:
        left, right = (judge.matrix(batch.column(c).to_pylist()) for c in ("left", "right"))
        each = np.arange(len(left))
        yield batch.select(["a", "b"]).take(pa.array(judge.likely(left, right, each, each)))


def similar(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two full shingle sets share `percent` of their union."""
    both = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def is_similar(percent: int, row: dict) -> dict:
    return {"a": row["a"], "b": row["b"], "linked": similar(row["left"], row["right"], percent)}


def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) with the value of each side, from a table of (id, value)."""
    left = values.select(F.col("id").alias("a"), F.col("value").alias("left"))
    right = values.select(F.col("id").alias("b"), F.col("value").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def shingle_bytes(words: int, row: dict) -> dict:
    return {"id": row["doc_id"], "value": shingle_set(row["text"], words).tobytes()}


def full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, value): the full shingle sets of the documents whose `id` is wanted."""
    ids = wanted.select(F.col("id").alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return map_rows(texts, partial(shingle_bytes, words), "id bigint, value binary")


def unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, id, component) of the buckets whose documents are not all in one group yet."""
    grouped = members.join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    spread = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(grouped.join(spread.where("low < high"), "bucket", "left_semi"))


def met_in_blocks(grouped: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs of blocks that together hold every two documents of one bucket in different groups.

    Only ids are dealt out; the columns of `values` join them where they are compared.
    """
    met = meeting_blocks(with_pools(grouped, BLOCK), BLOCK).join(values, "id")
    member = F.struct("block", "id", "component", *[c for c in values.columns if c != "id"])
    return met.groupBy("bucket", "low", "high").agg(F.collect_list(member).alias("members")).drop("bucket")


def joining_pairs(
    threshold: float, count: int, percent: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pairs that join the groups met in two blocks: likely ones, or with `percent` confirmed ones.

    A pair whose groups are already joined by an earlier one is left out, so there are fewer pairs than
    documents, however many of them are alike.
    """
    judge = SignatureJudge(threshold, count)
    for batch in batches:
        for row in batch.to_pylist():
            left, right = ([m for m in row["members"] if m["block"] == row[side]] for side in ("low", "high"))
            groups, others = (np.array([m["component"] for m in side]) for side in (left, right))
            i, j = np.nonzero(groups[:, None] != others)
            signs = (judge.matrix([m["signature"] for m in side]) for side in (left, right))
            alive = judge.likely(*signs, i, j)
            root: dict[int, int] = {}

            def group(g: int) -> int:
                while g in root:
                    g = root[g]
                return g

            pairs = []
            for x, y in zip(i[alive].tolist(), j[alive].tolist()):
                one, two = group(left[x]["component"]), group(right[y]["component"])
                if one != two and (percent is None or similar(left[x]["value"], right[y]["value"], percent)):
                    root[max(one, two)] = min(one, two)
                    pairs.append({"a": left[x]["id"], "b": right[y]["id"]})
            yield pa.RecordBatch.from_pylist(pairs, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its number of shingles and its group, named by the smallest doc_id in it.

    Documents are linked when `percent` of the shingles in either are in both; a group is everything
    reachable over links. `kept` marks the one document that stands for the group.
    """
    bands = band_count(percent / 100)
    count = bands * ROWS
    schema = "doc_id bigint, n_shingles bigint, set_id binary, signature binary"
    sketches = stored(map_rows(documents.select("doc_id", "text"), partial(sketch, words, count), schema))
    unique = stored(
        sketches.where("n_shingles > 0").groupBy("set_id", "signature").agg(F.min("doc_id").alias("id"))
    )

    keys = [F.xxhash64(F.lit(i), F.substring("signature", i * ROWS + 1, ROWS)) for i in range(bands)]
    members = unique.select("id", F.explode(F.array(*keys)).alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    crowded = stored(members.join(leaders.drop("n"), "bucket"))

    signatures = unique.select("id", "signature")
    pair, threshold = "a bigint, b bigint", percent / 100

    # every document with its bucket's leader
    pairs = crowded.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    signed = with_both(pairs, signatures.withColumnRenamed("signature", "value"))
    likely = stored(signed.mapInArrow(partial(likely_pairs, threshold, count), pair))
    sets = full_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("id")), words)
    judged = map_rows(with_both(likely, sets), partial(is_similar, percent), pair + ", linked boolean")
    links = stored(judged.where("linked").select("a", "b"))

    # documents of different groups: first who may belong together, then what their full sets say
    groups = stored(connected_components(links))
    met = met_in_blocks(unsettled(crowded.select("bucket", "id"), groups), signatures)
    maybe = met.mapInArrow(partial(joining_pairs, threshold, count, None), pair)
    clusters = connected_components(links.unionByName(maybe)).select("id", F.col("component").alias("bucket"))
    open_ends = unsettled(clusters, groups)
    values = signatures.join(full_sets(documents, open_ends, words), "id")
    found = met_in_blocks(open_ends, values).mapInArrow(partial(joining_pairs, threshold, count, percent), pair)
    links = links.unionByName(found)

    groups = unique.join(connected_components(links), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stand for their groups, with the columns they came with."""
    dropped = stored_table(group_near_duplicates(documents, words, percent).where(~F.col("kept")).select("doc_id"))
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
