"""Hard negatives and the threshold search under them against full scans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickmart.llm import negatives
from tickmart.llm.threshold import ANY_SCORE, SortedLists, whole_vectors

SCHEMA = "vec_id long, vector array<long>, label int, width string, block string"


def best(ids, scores, allowed, k, least, most):
    rows = [i for i in np.lexsort((ids, -scores)) if allowed[i] and least <= scores[i] <= most]
    return [(int(ids[i]), int(scores[i])) for i in rows[:k]]


@pytest.mark.parametrize("size, spread", [(3, 2), (200, 2), (3000, 50), (3000, 10**6), (300, 10**9)])
def test_threshold_search_equals_full_scan(size, spread):
    rng = np.random.default_rng(size + spread)
    vectors = rng.integers(-spread, spread + 1, (size, 3))
    ids = rng.permutation(size)
    lists = SortedLists(ids, vectors, spread)
    for query in [*rng.integers(-spread, spread + 1, (5, 3)), np.zeros(3, np.int64), np.array([0, -spread, 0])]:
        scores = vectors @ query
        middle = int(np.median(scores))
        windows = [ANY_SCORE, (middle - abs(middle) // 2, middle), (int(scores.max()) + 1, 2**62)]
        barred = ids % 3 == 0
        found = lists.search(query, 4, windows, barred[lists.order])
        assert found == [best(ids, scores, ~barred, 4, *window) for window in windows]


def test_negatives_equal_full_scan(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(1)
    vectors, labels = rng.integers(-9, 60, (300, 4)), rng.integers(0, 3, 300)
    rows = [(i, v.tolist(), int(label), "own", "column") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, "", ""), (901, [1, 2, 3, 4], None, "", ""), (None, [1, 2, 3, 4], 1, "", ""), (910, [], 1, "", ""), (911, [5], 1, "", "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows + odd + rows[:5], SCHEMA), F.col("vec_id") % 10 == 0, 3, 4)
    ids, expected = np.arange(300), []
    for anchor in range(0, 300, 10):
        scores = vectors @ vectors[anchor]
        for positive, own in best(ids, scores, (labels == labels[anchor]) & (ids != anchor), 3, *ANY_SCORE):
            inside = (labels != labels[anchor]) & (100 * scores >= 30 * own) & (100 * scores <= 90 * own)
            hits = best(ids, scores, inside, 4, *ANY_SCORE)
            expected += [(anchor, positive, rank + 1, i, own, score) for rank, (i, score) in enumerate(hits)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_vectors_give_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()


def test_only_finite_vectors_become_whole(spark):
    table = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("-inf")]), (6, [])], "id int, embedding array<float>")
    assert {r.id: r.vector for r in whole_vectors(table).collect()} == {1: [128, -1], 6: []}
