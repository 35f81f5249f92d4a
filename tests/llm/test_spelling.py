"""Spelling variants against all pairs of words compared one by one."""

import random

import numpy as np

from tickmart.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b))) and len(b) == len(a) + 1


def expected(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    most = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: o for w, o in most.items() if counts[o] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(3)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(500)} | {"a" * 300, "a" * 301}
    counts = {w: 10 ** rng.randint(0, 4) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 7)], "word string, n long")
    assert set(map(tuple, spelling.variants(table).collect())) == expected(counts)
    assert spelling.variants(table.limit(0)).isEmpty()


def test_trees_lose_no_word_in_reach():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 4, (500, spelling.DIMENSIONS)).astype(np.int8)
    tree = spelling.KdTree(points, 8)
    leaves = tree.locate(points)
    moved = points.copy()
    moved[np.arange(500), rng.integers(0, 16, 500)] += 1
    moved[np.arange(500), rng.integers(16, 32, 500)] -= 1
    reached = {(leaf, row) for leaf, _, rows in tree.reach(moved, True) for row in rows.tolist()}
    assert {(leaf, row) for row, leaf in enumerate(leaves.tolist())} <= reached


def test_words_are_runs_of_latin_letters(documents):
    found = spelling.word_counts(documents(["Straßen straßen ÉCOLE", "école-straßen", None, ""]), 4, 1).collect()
    assert {r.word: r.n for r in found} == {"straßen": 3, "École": 1, "école": 1}
