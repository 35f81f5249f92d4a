"""Removal of long byte strings that occur more than once, by suffix order.

A string can only recur if the place with the smallest hash inside it recurs
too.  These anchors, one for every few hundred bytes, are counted over the
corpus, and only the stretches of text around recurring ones are compared:
stretches with the same anchor meet in one task, equal ones are merged first,
and the suffixes of the rest are sorted.  Neighbours in suffix order that agree
over the whole length are matches, and the one that comes first in the corpus
has no earlier match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm import words
from tickmart.llm.templates import row_key
from tickmart.session import fresh_folder

MATCH_BYTES = 400
ANCHOR_BYTES = 64
#: Windows whose anchors are found in one go, and bytes whose suffixes are sorted together.
SEGMENT, SORT_BYTES = 1 << 21, 1 << 22
_NOTHING = np.zeros(256, bool)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _anchors(block: words.Block, start: int, end: int, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each anchor in ``data[start:end]``, and the anchor's hash."""
    firsts, lasts, hashes = [], [], []
    width = match - ANCHOR_BYTES + 1
    for at in range(start, end - match + 1, SEGMENT):
        stop = min(end, at + SEGMENT + match - 1)
        places = np.arange(at, stop - ANCHOR_BYTES + 1)
        h = block.hashes(places, places + ANCHOR_BYTES)
        low = _lowest((h & np.uint64(0xFFFFFFFFFF000000)) | (places - at).astype(np.uint64), width)
        edges = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        firsts.append(edges + at - start)
        lasts.append(np.append(edges[1:], len(low)) - 1 + at - start)
        hashes.append(h[(low[edges] & np.uint64(0xFFFFFF)).astype(np.int64)])
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(hashes)


def _ranks(data: np.ndarray, match: int) -> np.ndarray:
    """For each position, the rank of its next ``match`` bytes in suffix order (equal strings share one)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(data)]
    # a rank is the place of the first of its equals in suffix order, so places that differ already keep theirs
    order = np.argsort(key)
    ranks, open_places, length = np.empty(len(key), np.uint64), np.arange(len(key)), 8
    old = np.zeros(len(key), np.uint64)
    ordered = key[order]
    while True:
        fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        group = np.concatenate([[True], old[1:] != old[:-1]])
        at = np.arange(len(order))
        first, start = np.maximum.accumulate(np.where(fresh, at, 0)), np.maximum.accumulate(np.where(group, at, 0))
        places = open_places[order]
        ranks[places] = old + (first - start).astype(np.uint64)
        if length == match:
            return ranks
        alone = fresh & np.append(fresh[1:], True)
        open_places = places[~alone]
        # the second part may overlap the first, as the overlap is equal wherever the first part is
        step = min(length, match - length)
        length += step
        after = np.where(open_places + step < len(ranks), ranks[np.minimum(open_places + step, len(ranks) - 1)], np.uint64(0))
        keys = (ranks[open_places] << np.uint64(32)) | after
        order = np.argsort(keys)
        ordered = keys[order]
        old = ordered >> np.uint64(32)


def _matches(slices: list[bytes], match: int) -> list[tuple[list[int], list[int]]]:
    """For each slice, in corpus order: runs of windows that occur elsewhere, and that occur earlier (first, last, ...)."""
    sizes = np.array([len(s) for s in slices])
    begin = np.cumsum(sizes) - sizes
    ranks = _ranks(np.frombuffer(b"".join(slices), np.uint8), match)
    windows = sizes - match + 1
    at = np.repeat(begin - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    own = ranks[at]
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, later = np.zeros(len(at), bool), np.zeros(len(at), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    ends = np.cumsum(windows)
    return [(_runs((earlier | later)[e - n : e]), _runs(earlier[e - n : e])) for n, e in zip(windows, ends)]


def _runs(flags: np.ndarray) -> list[int]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    edges[1::2] -= 1
    return edges.tolist()


def repeated_windows(documents: DataFrame, match: int = MATCH_BYTES, keep_first: bool = False) -> DataFrame:
    """``row_key, windows``: runs (first, last, ...) of window starts whose ``match`` bytes occur elsewhere.

    With ``keep_first``, only those that occur earlier in the order of row keys.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, stop, block in words.blocks(frame.text, _NOTHING, lower=False):
                for i in range(first, stop):
                    start, end = block.text_starts[i - first], block.text_starts[i - first + 1] - 1
                    if end - start >= match:
                        a, b, h = _anchors(block, start, end, match)
                        data = block.data[start:end].tobytes()
                        keys = [md5(data[x : y + match], usedforsecurity=False).digest() for x, y in zip(a.tolist(), b.tolist())]
                        yield pd.DataFrame({"row_key": frame.row_key.iloc[i], "first": a, "last": b, "anchor": h.view(np.int64), "slice_key": keys})

    def gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in find(frames):
            held.append(frame)
            size += len(frame)
            if size > 50_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0

        def flush() -> pd.DataFrame:
            # a stretch that shares its anchor with no other has no match elsewhere
            sharing = Counter(r[0] for r in held)
            own = sorted((r for r in held if sharing[r[0]] > 1), key=lambda r: r[2])
            rest = [r for r in held if sharing[r[0]] == 1]
            found = [*(_matches([r[1] for r in own], match) if own else []), *(([], []) for _ in rest)]
            return pd.DataFrame([(r[0], r[3], *f) for r, f in zip(own + rest, found)], columns=["anchor", "slice_key", "elsewhere", "earlier"])

        for frame in frames:
            for row in zip(frame.anchor, frame.slice, zip(frame.first_key, frame.first_at), frame.slice_key):
                if held and row[3] == held[-1][3]:
                    continue  # the same stretch of a repeated row
                if size > SORT_BYTES and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield flush()

    anchors = documents.select("row_key", "text").mapInPandas(gathered, "row_key long, first long, last long, anchor long, slice_key binary")
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "repeats")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    key = ["anchor", "slice_key"]
    classes = anchors.groupBy(*key).agg(F.min(F.struct("row_key", "first", "last")).alias("head"), F.count("*").alias("n"))
    classes = classes.withColumn("n_slices", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1 or n_slices > 1")
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    # only stretches that differ around a common anchor have to be compared, so no other text is moved
    places = classes.where("n_slices > 1").groupBy("head.row_key").agg(F.collect_list(F.struct("head.first", "head.last", *key)).alias("places"))
    sliced = (
        documents.select("row_key", F.encode("text", "UTF-8").alias("data")).join(places, "row_key").select("row_key", "data", F.explode("places").alias("p"))
        .select("p.anchor", F.expr(f"substring(data, int(p.first) + 1, int(p.last - p.first) + {match})").alias("slice"), F.col("row_key").alias("first_key"), F.col("p.first").alias("first_at"), "p.slice_key")
    )
    compared = sliced.repartition("anchor").sortWithinPartitions(*key).mapInPandas(
        compare, "anchor long, slice_key binary, elsewhere array<long>, earlier array<long>"
    )
    found = anchors.join(classes.join(compared, key, "left"), key)
    whole = F.array(F.lit(0).cast("long"), F.col("last") - F.col("first"))
    head = (F.col("row_key") == F.col("head.row_key")) & (F.col("first") == F.col("head.first"))
    runs = F.when(head, F.col("earlier")).otherwise(whole) if keep_first else F.when(F.col("n") > 1, whole).otherwise(F.col("elsewhere"))
    shifted = found.select("row_key", "first", runs.alias("runs")).where(F.size("runs") > 0)
    return shifted.select("row_key", F.transform("runs", lambda x: x + F.col("first")).alias("runs")).groupBy("row_key").agg(F.flatten(F.collect_list("runs")).alias("windows"))


def _cut(data: bytes, windows: np.ndarray | None, match: int) -> tuple[list[tuple[int, int]], bytes]:
    """Maximal removed runs of bytes, and what is left."""
    spans: list[tuple[int, int]] = []
    if windows is not None:
        for a, b in sorted(zip(windows[::2].tolist(), windows[1::2].tolist())):
            if spans and a <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], b + match))
            else:
                spans.append((a, b + match))
    edges = [0, *(x for s in spans for x in s), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(documents: DataFrame, match: int = MATCH_BYTES, keep_first: bool = False) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` to every document.

    Removes each byte of a ``match``-byte string that also starts anywhere
    else.  A null text counts as empty, and shorter texts stay whole.  Rows
    equal in id and text repeat each other.  Other columns pass through;
    existing columns of these names are replaced.
    """
    own = documents.drop("kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    keyed = own.select(F.struct("*").alias("row"), "text", row_key().alias("row_key"))

    @F.pandas_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, windows in batches:
            rows = []
            for text, own in zip(texts, windows):
                data = text.encode() if isinstance(text, str) else b""
                spans, kept = _cut(data, own, match)
                rows.append((kept, len(data), len(data) - len(kept), len(spans), sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeated_windows(keyed, match, keep_first)
    return keyed.join(found, "row_key", "left").select("row", cut("row.text", "windows").alias("cut")).select("row.*", "cut.*")
