"""Fagin's threshold algorithm over one block of whole-number vectors.

A block keeps a sorted list of its vectors for every dimension.  A query reads
the lists from the end that its own sign favours, scores every vector it meets,
and stops once the best score still possible further down, the threshold, is
below the k-th score of each window asked for.

The threshold at a depth doesn't depend on what was met, so the search jumps to
the first depth at which it could stop instead of walking there step by step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A range of scores that no score lies outside.
ANY_SCORE = (-(2**63), 2**63 - 1)


def whole_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``vector``, the components in whole parts of ``1 / scale``, rounded down.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = embeddings.where(F.col(column).isNotNull() & F.forall(column, usable))
    return rows.withColumn("vector", F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


class SortedLists:
    """The vectors of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest_weight: float = 1.0):
        """``vectors`` has a row for each id; ``largest_weight`` bounds the components of all queries."""
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        # single or double precision holds every sum exactly while it stays below these powers of two
        largest = float(np.abs(vectors.astype(np.float64)).max(initial=0)) * max(largest_weight, 1) * max(vectors.shape[1], 1)
        self.kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        self.vectors = vectors[order].astype(self.kind)
        self.order = order
        self.lists = np.argsort(self.vectors.T, axis=1).astype(np.int32)
        self.values = np.take_along_axis(self.vectors.T, self.lists, axis=1)
        n, depths = len(ids), [16]
        while depths[-1] < n:
            depths.append(depths[-1] * 5 // 4 + 1)
        self.depths = np.minimum(depths, n)

    def search(self, query: np.ndarray, k: int, windows: list[tuple[int, int]], barred: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window ``(least, most)``, the ``k`` best ``(id, score)`` with a score inside it.

        Higher scores come first and ties go to the smaller id.  ``barred``
        marks vectors to leave out, in the order of ``self.ids``.
        """
        query = query.astype(self.kind)
        used = np.flatnonzero(query)
        ahead = query[used] > 0
        # the threshold after each depth: the next entry of every list, weighted by the query
        entry = np.minimum(self.depths, len(self.ids) - 1)
        at = np.where(ahead[:, None], len(self.ids) - 1 - entry, entry)
        bounds = query[used] @ self.values[used[:, None], at]
        met = np.zeros(len(self.ids), bool)
        step, done = 0, len(self.depths) - 1
        if not len(used):
            step = done
        while True:
            depth = self.depths[step]
            if depth * len(used) >= 4 * len(self.ids) or step == done:
                met[:] = True
            else:
                met[self.lists[used[ahead], len(self.ids) - depth :]] = True
                met[self.lists[used[~ahead], :depth]] = True
            whole = met.all()
            rows = np.flatnonzero(met & ~barred)
            scores = (self.vectors @ query)[rows] if 2 * len(rows) > len(met) else self.vectors[rows] @ query
            found = [self._best(self.ids[rows], scores, k, least, most) for least, most in windows]
            if whole:
                return found
            # a window that isn't full could still take any score down to its least
            need = min(best[-1][1] if len(best) == k else least for best, (least, _) in zip(found, windows))
            below = np.flatnonzero(bounds < need)
            stop = int(below[0]) if len(below) else done
            if stop <= step:
                return found
            step = stop

    @staticmethod
    def _best(ids: np.ndarray, scores: np.ndarray, k: int, least: int, most: int) -> list[tuple[int, int]]:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[len(inside) - k]]
        # ids are sorted, so a stable sort settles ties
        inside = inside[np.argsort(-scores[inside], kind="stable")][:k]
        return list(zip(ids[inside].tolist(), scores[inside].astype(np.int64).tolist()))


def block_lists(ids: Sequence[int], vectors: Sequence[np.ndarray], queries: Sequence[np.ndarray]) -> SortedLists:
    """The sorted lists of a block's vectors, all of one length, for the given queries."""
    largest = max((float(np.abs(q.astype(np.float64)).max(initial=0)) for q in queries), default=1.0)
    return SortedLists(np.asarray(ids, np.int64), np.stack(list(vectors)), largest)
