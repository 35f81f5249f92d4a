"""Spelling variants: words one edit apart, each led back to its most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by at
most two, so words near each other are close as points of letter counts.  K-d
trees over these points find the candidates: a search drops every box that the
edit can't reach, and the order of letters is checked for what is left.

A tree over a sample of words divides each word length into cells of a bounded
size.  A word is stored in one cell and searched in each cell that an edit can
lead to, which are few, so the work is spread however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a cell, about, and of a leaf of the tree that a task builds over a cell.
CELL_WORDS = 50_000
LEAF_WORDS = 96
#: Words that the cells are laid out by, at most about.
SAMPLE_WORDS = 100_000
#: Letters counted apart; all others share the remaining dimensions.
LETTERS = "etaoinsrhdlucmfywgpbvkxqjz"
DIMENSIONS = 32
#: A word's form is at least this many times as frequent.
FORM_RATIO = 10
_HITS = "word string, near string, near_n long"


def code_points(words: list[str]) -> np.ndarray:
    """Words of equal length as a table of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Points of letter counts of words given as code points."""
    known = np.full(128, -1)
    known[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    others = len(LETTERS) + codes % (DIMENSIONS - len(LETTERS))
    place = np.where(codes < 128, known[np.minimum(codes, 127)], -1)
    place = np.where(place < 0, others, place) + np.arange(len(codes))[:, None] * DIMENSIONS
    counts = np.bincount(place.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS)
    # points only come closer when high counts are taken as one, so no candidate is lost
    return np.minimum(counts, 100).astype(np.int8)


class KdTree:
    """A k-d tree over points of small counts.

    Every node splits its points as evenly as one count allows; points that no
    count tells apart stay together.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaf_size = leaf_size
        self.leaves = 0
        self._root = self._split(points, np.arange(len(points)))

    def _split(self, points: np.ndarray, rows: np.ndarray) -> tuple:
        own = points[rows]
        if len(rows) > self.leaf_size:
            shares = np.stack([(own <= v).mean(axis=0) for v in range(4)])
            value, dimension = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[value, dimension] < 1:
                low = own[:, dimension] <= value
                return int(dimension), int(value), self._split(points, rows[low]), self._split(points, rows[~low])
        self.leaves += 1
        return self.leaves - 1, rows

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        out = np.empty(len(points), np.int32)
        held = [(self._root, np.arange(len(points)))]
        while held:
            node, rows = held.pop()
            if len(node) == 2:
                out[rows] = node[0]
            else:
                low = points[rows, node[0]] <= node[1]
                held += [(node[2], rows[low]), (node[3], rows[~low])]
        return out

    def reach(self, points: np.ndarray, replaced: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``leaf, its rows, points`` for every leaf whose box some points reach.

        A point reaches what it becomes when one letter is put in and, if
        ``replaced``, another is taken out.
        """
        # the dimension in which each point has used up its letter; none may be taken out unless replaced
        unused = np.full(len(points), -1, np.int8)
        held = [(self._root, np.arange(len(points)), unused, unused if replaced else unused - 1)]
        while held:
            node, rows, put, taken = held.pop()
            if len(node) == 2:
                yield node[0], node[1], rows
                continue
            dimension, value, low, high = node
            away = points[rows, dimension] - value
            over, under = away == 1, away == 0
            near = (away <= 0) | (over & ((taken == -1) | (taken == dimension)))
            if near.any():
                held.append((low, rows[near], put[near], np.where(over, np.int8(dimension), taken)[near]))
            near = (away >= 1) | (under & ((put == -1) | (put == dimension)))
            if near.any():
                held.append((high, rows[near], np.where(under, np.int8(dimension), put)[near], taken[near]))


def _signatures(points: np.ndarray) -> np.ndarray:
    """Two bits for each count, one if it is above 0 and one if it is above 1; they differ in no more places than letters do."""
    return np.packbits(np.concatenate([points > 0, points > 1], axis=1), axis=1).view(np.uint64)[:, 0]


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by exactly one edit; ``long`` has as many letters or one more."""
    n = short.shape[1]
    if long.shape[1] == n:
        return (short != long).sum(axis=1) == 1
    ahead = np.cumprod(short == long[:, :n], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    behind = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return ahead + behind >= n


def near_pairs(asked: list[str], stored: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and ``stored`` one edit apart; all words of a list have one length, ``stored`` no shorter ones."""
    codes, others = code_points(asked), code_points(stored)
    points, places = letter_counts(codes), letter_counts(others)
    longer = others.shape[1] - codes.shape[1]
    signs, marks = _signatures(points), _signatures(places)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for _, rows, reached in KdTree(places, LEAF_WORDS).reach(points, not longer):
        i, j = np.nonzero(np.bitwise_count(signs[reached][:, None] ^ marks[rows]) <= 2 - longer)
        i, j = reached[i], rows[j]
        near = _one_edit(codes[i], others[j])
        found.append((i[near], j[near]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: words of ``text`` with at least ``least_letters`` letters that occur ``least_count`` times or more.

    Words are runs of Latin letters, A to Z in lower case.  Null and empty
    texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = documents.select(F.explode(runs).alias("run")).select(F.translate("run", capitals, capitals.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _cells(words: DataFrame) -> dict[int, tuple[KdTree, int]]:
    """A tree that divides the words of each length into cells, laid out by a sample, and its first cell's number."""
    sizes = {row.length: row.n for row in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    one_in = max(1, sum(sizes.values()) // SAMPLE_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").toPandas().word
    cells, first = {}, 0
    for length, n in sorted(sizes.items()):
        own = sample[sample.str.len() == length].tolist()
        points = letter_counts(code_points(own)) if own else np.zeros((0, DIMENSIONS), np.int8)
        tree = KdTree(points, max(1, CELL_WORDS * len(own) // n))
        cells[length] = tree, first
        first += tree.leaves
    return cells


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: each pair of words one edit apart, in both directions.

    Takes ``word`` and ``n``, each word once.
    """
    cells = _cells(words)
    shared = words.sparkSession.sparkContext.broadcast(cells)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, own in frame.groupby(frame.word.str.len()):
                points = letter_counts(code_points(own.word.tolist()))
                tree, first = shared.value[length]
                yield own.assign(cell=first + tree.locate(points), asked=False)
                for longer in (0, 1):
                    if length + longer in shared.value:
                        tree, first = shared.value[length + longer]
                        for leaf, _, rows in tree.reach(points, not longer):
                            yield own.iloc[rows].assign(cell=first + leaf, asked=True)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        stored, asked = frame[~frame.asked], frame[frame.asked]
        out = []
        for _, own in asked.groupby(asked.word.str.len()):
            if len(stored):
                i, j = near_pairs(own.word.tolist(), stored.word.tolist())
                one, two = own.iloc[i], stored.iloc[j]
                out.append(pd.DataFrame({"word": one.word.to_numpy(), "near": two.word.to_numpy(), "near_n": two.n.to_numpy()}))
                if len(own.word.iloc[0]) < len(stored.word.iloc[0]):
                    out.append(pd.DataFrame({"word": two.word.to_numpy(), "near": one.word.to_numpy(), "near_n": one.n.to_numpy()}))
        return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": []})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, cell int, asked boolean")
    return dealt.groupBy("cell").applyInPandas(search, _HITS)


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word``, ``n``).

    Near words differ by exactly one inserted, deleted or replaced letter.  A
    word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least ten times as frequent, else null.  The root is
    where the forms lead to in the end, the word itself without one.  Repeated
    words add up; null words are left out.
    """
    words = words.where("word is not null and word != ''").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("most")
    )
    joined = words.join(near, "word", "left")
    is_form = -F.col("most.n") >= FORM_RATIO * F.col("n")
    placed = joined.select(
        "word", F.when(is_form, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("most.n")).alias("form_n"),
    ).checkpoint()
    # each pass doubles the steps followed; forms are ten times as frequent each, so few are needed
    roots = placed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
