"""Groups of similar embeddings against all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from tidewater.llm import embedding_duplicates
from tidewater.llm.embedding_duplicates import group_similar_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id long, component string"


def all_pairs(vectors):
    """(n_links, component_id) of every vector from the full matrix of cosines."""
    rows = np.array(vectors, np.float32).astype(float)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        least = np.minimum(group, np.where(near, group[None, :], len(rows)).min(axis=1))
        if (least == group).all():
            return near.sum(axis=1), group
        group = least


def clustered(rng, size):
    """Random vectors, chains of neighbours, a large group of near copies and exact copies."""
    rows = [rng.normal(size=24) for _ in range(size)]
    rows += [rows[0] + rng.normal(size=24) * 0.05 for _ in range(size // 3)]
    for start in range(20):
        step = rng.normal(size=24) * 0.25
        rows += [rows[start + 1] + step * k for k in range(1, 5)]
    rows += [rows[30]] * 40
    order = rng.permutation(len(rows))
    return [rows[i].tolist() for i in order]


@pytest.mark.parametrize("block", [2048, 128])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    monkeypatch.setattr(embedding_duplicates, "SAMPLE", 300)
    vectors = clustered(np.random.default_rng(2), 900)
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [1.0]]
    df = spark.createDataFrame([(i, v, 0, i, "x") for i, v in enumerate(vectors + odd)], SCHEMA)
    got = group_similar_embeddings(df).orderBy("vec_id").toPandas()
    n_links, component = all_pairs(vectors)
    assert (got.kept == (got.component_id == got.vec_id)).all()
    assert got.vec_id.tolist() == list(range(len(vectors) + len(odd)))
    assert (got.n_links[len(vectors) :] == 0).all() and got.kept[len(vectors) :].all()
    right = (got.n_links[: len(vectors)] == n_links) & (got.component_id[: len(vectors)] == component)
    assert right.all() if block == 2048 else right.mean() >= 0.98  # one leaf misses nothing
    assert (got.n_links[: len(vectors)] <= n_links).all()


def test_empty_and_unusable_tables(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    one = group_similar_embeddings(spark.createDataFrame([(7, None, 0, 1, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in one] == [(7, 0, 7, True)]
