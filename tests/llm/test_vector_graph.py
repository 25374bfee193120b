"""Links between vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from hearthmap.llm import vector_graph
from hearthmap.llm.vector_graph import linked_vectors
from tests.llm.test_near_duplicates import groups_of

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_links(rows, min_cosine):
    """(vec_id, n_links, component_id, kept) from the cosines of all pairs."""
    ids, labels = [r[0] for r in rows], np.array([r[2] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (vectors @ vectors.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = groups_of(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    return sorted((i, int(n), root[i], root[i] == i) for i, n in zip(ids, near.sum(axis=1), strict=True))


@pytest.mark.parametrize("sizes", [{}, {"PIVOT_VECTORS": 100, "BLOCK": 100, "QUERIES": 50}])
def test_links_equal_all_pairs(spark, monkeypatch, sizes):
    """Loose vectors, pairs, exact copies, and a group of near copies that is larger than a block."""
    for name, value in sizes.items():
        monkeypatch.setattr(vector_graph, name, value)
    rng = np.random.default_rng(7)
    loose = rng.normal(size=(600, 24))
    pairs = loose[:60] + rng.normal(scale=0.15, size=(60, 24))
    crowd = rng.normal(size=24) + rng.normal(scale=0.1, size=(260, 24))
    vectors = np.vstack([loose, pairs, crowd, loose[100:110], loose[100:110]])
    labels = np.concatenate([np.arange(600) % 2, np.arange(60) % 2, np.ones(260), np.arange(20) % 2])
    order = rng.permutation(len(vectors))
    rows = [(int(n), [float(np.float32(x)) for x in vectors[k]], int(labels[k])) for n, k in enumerate(order)]
    expected = plain_links(rows, 0.93)
    assert max(r[1] for r in expected) > 250
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA), 0.93)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_odd_vectors(spark):
    one = [1.0, 2.0]
    rows = [
        (1, one, 1), (2, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
        (8, [1.0, None], 1), (9, [float("nan"), 1.0], 1), (10, [float("inf"), 1.0], 1), (11, [1.0, 2.0, 0.0], 1), (None, [2.0, 4.0], 1), (None, None, None),
    ]
    found = [tuple(r) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    linked = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 3, 1, False), (None, 0, None, False)]
    assert sorted(found, key=str) == sorted(linked + [(n, 0, n, True) for n in range(3, 12)], key=str)
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
