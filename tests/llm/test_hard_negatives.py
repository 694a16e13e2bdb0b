"""Hard negatives, compared with scoring every row for every anchor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(ids, labels, vectors, anchors, most=5):
    found = []
    for a in anchors:
        i = int(np.flatnonzero(ids == a)[0])
        scores = (vectors @ vectors[i]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and ids[j] != a][:most]:
            fitting = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(int(a), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j]))
                      for rank, j in enumerate(fitting[:most], 1)]
    return sorted(found)


def test_negatives_equal_a_full_search_with_one_tree_and_with_many(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = (centres[rng.integers(0, 6, 1500)] + rng.normal(size=(1500, 8)) * 0.1).astype(np.float32)
    vectors[100:110] = vectors[0]  # ties
    labels, ids = rng.integers(0, 3, 1500), np.arange(1500)
    rows = spark.createDataFrame([(i, vectors[i].tolist(), int(labels[i]), "") for i in range(1500)], SCHEMA)
    want = expected(ids, labels, np.floor(256 * vectors.astype(float)), ids[::20])
    for size in (4096, 20):
        got = mine_hard_negatives(rows, F.col("vec_id") % 20 == 0, tree_anchors=size)
        assert sorted(map(tuple, got.collect())) == want


def test_rows_that_cannot_be_scored_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.9], 2, ""), (2, [0.9], 2, "")]
    bad = [(None, [1.0, 0.0], 2, ""), (4, None, 2, ""), (5, [1.0, None], 2, ""), (6, [1.0, float("nan")], 2, ""),
           (7, [float("inf"), 0.0], 2, ""), (8, [1.0, 0.0], None, "")]
    got = mine_hard_negatives(spark.createDataFrame(good + bad, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_tree_has_the_shortest_edges():
    points = np.array([[0.0], [10.0], [1.0], [11.0]])
    tree = spanning_tree(np.arange(4), np.zeros(4), points)
    assert sorted(tree.edges.tolist()) == [0, 1, 1, 9]
    assert tree.depths.tolist() == [0, 1, 2, 3]
