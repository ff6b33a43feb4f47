"""Group embeddings whose cosine reaches a threshold, and count every vector's links.

1. Equal vectors go on as one.
2. Every vector is compared with a bounded sample. This settles large groups early: their members are joined
   by the links to the sample, whatever happens later.
3. A forest of random-projection trees deals the vectors into leaves. Each split cuts at the median of a
   random projection, and vectors close to the cut go to both sides. Trees are added until a pair right at
   the threshold shares a leaf with a chance of 1 - MISS.
4. The vectors of a leaf are compared block by block. Members of one large group need not meet each other.
   Links joined give the groups.
5. Links are counted within each group. Vectors within half the angle of the group's first one are all
   linked with each other, which leaves only the others to be compared.

So a large group of near copies costs time in proportion to its size. Steps 4 and 5 return one row per vector
at most, never a row per pair.

Defined results: cosines are taken in double precision; a vector that is null, zero, holds null or non-finite
entries or has another length than most is linked with nothing; equal vectors are linked; an empty table
gives an empty result. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import meeting_blocks, with_pools
from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored
from tidewater.llm.whitening import usable_vectors

#: Vectors that every other one is compared with and that the trees are fitted on.
SAMPLE = 2048
#: Vectors compared with each other at once; leaves are about as large.
BLOCK = 2048
#: Chance that a pair right at the threshold shares no leaf.
MISS = 0.01
#: Width of the overlap of a split, in standard deviations of the distance of such a pair along a projection.
SPILL = 0.35
#: Share of such pairs that a split still parts, and of vectors that go to both sides, where projections are normal.
PARTED, DOUBLED = 0.06, 0.13
#: Levels down to which splits have medians of their own; below, sample points are too few.
FITTED_LEVELS = 7


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch.column("embedding").flatten().to_numpy().astype(float).reshape(batch.num_rows, -1) + 0.0
            data = [row.tobytes() for row in values[(values != 0).any(axis=1)]]
            ids = batch.column("vec_id").to_numpy()[(values != 0).any(axis=1)]
            keys = [xxhash.xxh3_128_digest(x) for x in data]
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "key": pa.array(keys, pa.binary()), "vector": pa.array(data, pa.binary())})


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric matrix of links: each linked row with the first row that it reaches."""
    first = np.full(len(near), -1)
    for i in np.flatnonzero(near.any(axis=1)):
        if first[i] < 0:
            reached = np.zeros(len(near), bool)
            edge = np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
            first[reached] = i
    linked = np.flatnonzero(first >= 0)
    return linked, first[linked]


@dataclass
class Forest:
    """Trees over unit vectors. The splits of one level of a tree share a direction but not the place of the cut."""

    directions: np.ndarray  # tree, level, entry
    cuts: list[list[np.ndarray]]  # tree, level, the upper part of the path so far
    spill: float

    @staticmethod
    def fit(sample: np.ndarray, count: int, cosine: float) -> Forest:
        """A forest for `count` vectors, cut at the medians of `sample`, which holds no two linked vectors."""
        depth = max(0, math.ceil(math.log(count / BLOCK) / math.log(2 / (1 + DOUBLED))))
        trees = math.ceil(math.log(MISS) / math.log(1 - (1 - PARTED) ** depth)) if depth else 1
        directions = np.random.default_rng(11).normal(size=(trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        cuts = []
        for tree in directions:
            path, levels = np.zeros(len(sample), int), []
            for level, direction in enumerate(tree):
                along, cell = sample @ direction, upper_path(path, level)
                middle = np.full(2 ** min(level, FITTED_LEVELS), np.median(along))
                for c in np.unique(cell):
                    middle[c] = np.median(along[cell == c])
                levels.append(middle)
                path = 2 * path + (along >= middle[cell])
            cuts.append(levels)
        return Forest(directions, cuts, SPILL * math.sqrt((2 - 2 * cosine) / sample.shape[1]))

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each tree: the places of the vectors and the leaves they reach."""
        for number, (tree, levels) in enumerate(zip(self.directions, self.cuts)):
            row, path = np.arange(len(vectors)), np.zeros(len(vectors), int)
            for level, (direction, middle) in enumerate(zip(tree, levels)):
                off = (vectors @ direction)[row] - middle[upper_path(path, level)]
                low, high = off < self.spill, off >= -self.spill
                row = np.concatenate([row[low], row[high]])
                path = np.concatenate([2 * path[low], 2 * path[high] + 1])
            yield number, row, path


def upper_path(path: np.ndarray, level: int) -> np.ndarray:
    return path >> max(0, level - FITTED_LEVELS)


def links_to_sample(unique: DataFrame, ids: np.ndarray, sample: np.ndarray, groups: np.ndarray, cosine: float) -> DataFrame:
    """(a, b): every vector with the sample's groups that it is linked to, each named by one of its vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                row, hit = np.nonzero(unit_rows(part.column("vector").to_pylist()) @ sample.T >= cosine)
                pairs = np.unique(row * len(sample) + groups[hit])
                own = part.column("id").to_numpy()[pairs // len(sample)]
                yield pa.RecordBatch.from_pydict({"a": own, "b": ids[pairs % len(sample)]})

    return unique.select("id", "vector").mapInArrow(compare, "a bigint, b bigint").where("a <> b")


def leaf_members(vectors: DataFrame, forest: Forest) -> DataFrame:
    """(bucket, id, component): every vector in each leaf that it reaches."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column("vector").to_pylist())
                for tree, row, path in forest.leaves(rows):
                    ids, groups = (batch.column(c).to_numpy()[row] for c in ("id", "component"))
                    bucket = path * len(forest.cuts) + tree
                    yield pa.RecordBatch.from_pydict({"bucket": bucket, "id": ids, "component": groups})

    return vectors.mapInArrow(deal, "bucket bigint, id bigint, component bigint")


def two_blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and unit vectors of a pair of blocks, and the places in both of the first and second block."""
    block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
    rows = unit_rows(table.column("vector").to_pylist())
    return table.column("id").to_numpy(), rows, np.flatnonzero(block == low), np.flatnonzero(block == high)


def group_links(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """(a, b): links that join what the blocks of each bucket hold; fewer than there are members."""

    def compare(table: pa.Table) -> pa.Table:
        ids, rows, left, right = two_blocks(table)
        near = np.zeros((len(ids), len(ids)), bool)
        near[np.ix_(left, right)] = rows[left] @ rows[right].T >= cosine
        near |= near.T
        np.fill_diagonal(near, False)
        a, b = spanning_links(near)
        return pa.table({"a": ids[a], "b": ids[b]})

    met = meeting_blocks(members, BLOCK).join(vectors.select("id", "vector"), "id")
    return met.groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint").where("a <> b").distinct()


def link_counts(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """(id, n): how many vectors, copies included, each one is linked to in the blocks that it meets."""

    def compare(table: pa.Table) -> pa.Table:
        ids, rows, left, right = two_blocks(table)
        copies = table.column("copies").to_numpy()
        near = rows[left] @ rows[right].T >= cosine
        if (same := np.array_equal(left, right)):
            np.fill_diagonal(near, False)
        n = near @ copies[right]
        if same:
            return pa.table({"id": ids[left], "n": n})
        return pa.table({"id": ids[np.append(left, right)], "n": np.append(n, copies[left] @ near)})

    met = meeting_blocks(members, BLOCK).join(vectors.select("id", "copies", "vector"), "id")
    counted = met.groupBy("bucket", "low", "high").applyInArrow(compare, "id bigint, n bigint")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))


def close_to_first(grouped: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The linked vectors (component, id, copies), with whether each is within half the angle of its group's first."""
    within = math.cos(math.acos(cosine) / 2) + 1e-12

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, first = (unit_rows(batch.column(c).to_pylist()) for c in ("vector", "first"))
                close = pa.array((own * first).sum(axis=1) >= within)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], close], names=["component", "id", "copies", "close"])

    firsts = vectors.select(F.col("id").alias("component"), F.col("vector").alias("first"))
    both = grouped.join(vectors, "id").join(firsts, "component").select("component", "id", "copies", "vector", "first")
    return both.mapInArrow(judge, "component bigint, id bigint, copies bigint, close boolean")


def group_similar_embeddings(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: its links, and its group named by the smallest vec_id reachable over links.

    `kept` marks the one vector that stands for the group.
    """
    usable = stored(usable_vectors(embeddings)[0].mapInArrow(vector_bytes, "vec_id bigint, key binary, vector binary"))
    unique = stored(usable.groupBy("key", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    count = unique.count()
    sampled = unique.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    everyone = embeddings.select("vec_id")
    if not count:
        nothing = F.lit(0).cast("long").alias("n_links")
        return everyone.select("vec_id", nothing, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    ids, sample = np.array([r.id for r in sampled]), unit_rows([r.vector for r in sampled])
    groups = np.arange(len(ids))
    linked, first = spanning_links(sample @ sample.T >= cosine)
    groups[linked] = first
    links = stored(links_to_sample(unique, ids, sample, groups, cosine))

    settled = unique.join(stored(connected_components(links)), "id", "left").select(
        "id", "vector", F.coalesce("component", "id").alias("component")
    )
    forest = Forest.fit(sample[np.unique(groups)], count, cosine)
    dealt = stored(leaf_members(settled, forest))
    members = with_pools(dealt, BLOCK).select("bucket", "id", "pool")
    found = links.unionByName(group_links(members, unique, cosine))

    vectors = unique.select("id", "copies", "vector")
    judged = stored(close_to_first(connected_components(found), vectors, cosine))
    close = judged.where("close").groupBy("component").agg(F.sum("copies").alias("together"))
    open_ends = judged.where("not close").select("component").distinct()
    rest = judged.join(open_ends, "component", "left_semi").select(
        F.col("component").alias("bucket"), "id", F.when(F.col("close"), 1).alias("pool")
    )
    counted = judged.join(close, "component").join(link_counts(rest, vectors, cosine), "id", "left").select(
        "id", "component", (F.when(F.col("close"), F.col("together") - F.col("copies")).otherwise(0) + F.coalesce("n", F.lit(0))).alias("n")
    )
    named = unique.join(counted, "id", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return everyone.join(usable.select("vec_id", "key").join(named, "key"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
