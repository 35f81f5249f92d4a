"""Near-duplicate documents by order MinHash, which estimates edit similarity.

A text's shingles are numbered by occurrence, so all are distinct.  Each of
several hash functions picks the few shingles with the smallest values and
keeps them in text order; two texts agree on such a sample only if they share
the shingles and their order.  Exact copies are joined first and compared once.

Aligning all texts that agree on a sample would cost the square of a group's
size.  Instead, each text is first compared with two leaders of its group: the
text that most others agree with, and one picked by hash.  Every pair of a group
that this leaves in different classes is then compared too, unless the texts'
lengths or parities prove it unlike: a parity bit tells whether an odd number of
a text's shingles fall on it, so two texts differ in at least as many shingles
as in bits.  A comparison aligns two texts' shingles within a band wide enough
for the similarity asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import words
from tickmart.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 12
SAMPLE_SHINGLES = 3
#: Parity bits of a text, in words of 64.
PARITY_WORDS = 16
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def copy_key() -> Column:
    """A key of a text, null where there is nothing to compare."""
    return F.when(F.length(F.trim("text")) > 0, F.md5("text"))


def _shingles(block: words.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of all texts and where each text's begin.

    A text with fewer words than ``size`` has one shingle of all its bytes.
    """
    h, counts = block.hashes(), np.diff(block.first_word)
    n = np.maximum(counts - size + 1, 1)
    begin = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(begin[-1]) - begin[owner] + block.first_word[owner]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    for k in range(size):
        out = words.mix(out + padded[at + k])
    short = np.flatnonzero(counts < size)
    out[begin[short]] = block.hashes(block.text_starts[short], block.text_starts[short + 1] - 1)
    out = words.mix(out)
    key = words.mix(out + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not fresh.all():
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
        label = np.zeros(len(out), np.uint64)
        label[order] = np.arange(len(fresh)) - run
        out = np.where(label > 0, words.mix(out + label), out)
    return out, begin


def _samples(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One ordered sample of smallest shingles for each text and hash function."""
    starts, owner = begin[:-1], np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    out = np.empty((len(starts), SAMPLES), np.int64)
    for k in range(SAMPLES):
        values = (shingles ^ np.uint64(0xA24BAED4963EE407 * (k + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0x9FB21C651E98DF25)
        values ^= values >> np.uint64(28)
        places = np.full((len(starts), SAMPLE_SHINGLES), len(values))
        for j in range(SAMPLE_SHINGLES):
            least = np.minimum.reduceat(values, starts)
            hit = np.flatnonzero((values == least[owner]) & (values != _LAST))
            places[owner[hit], j] = hit
            values[hit] = _LAST
        places.sort(axis=1)
        sample = np.full(len(starts), np.uint64(k))
        padded = np.append(shingles, np.uint64(0))
        for j in range(SAMPLE_SHINGLES):
            sample = words.mix(sample + padded[places[:, j]])
        out[:, k] = sample.view(np.int64)
    return out


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit."""
    n_bits = 64 * PARITY_WORDS
    return np.packbits((np.bincount(shingles % n_bits, minlength=n_bits) & 1).astype(bool)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that an alignment within the band matches, over all shingles of both texts."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(i) < least / (1 + least) * (len(a) + len(b)) - 1e-9:
        return 0.0
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    use = np.abs(i - j) <= band
    j = j[use][np.argsort(i[use])]
    matched = len(j) if (np.diff(j) > 0).all() else _longest_increasing(j)
    return matched / (len(a) + len(b) - matched)


def _longest_increasing(values: np.ndarray) -> int:
    from bisect import bisect_left

    tails: list[int] = []
    for x in values.tolist():
        at = bisect_left(tails, x)
        tails[at : at + 1] = [x]
    return len(tails)


def _links(texts: DataFrame, similarity: float, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` between the keys of different texts at least ``similarity`` alike, and the ``root`` of each linked ``copy``."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, stop, block in words.blocks(frame.text):
                samples = _samples(*_shingles(block, shingle_words))
                yield pd.DataFrame({"copy": frame.copy_key.iloc[first:stop].to_numpy(), "samples": list(samples)})

    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, stop, block in words.blocks(frame.text):
                out, begin = _shingles(block, shingle_words)
                of_text = np.split((out >> np.uint64(32)).astype("<u4"), begin[1:-1])
                yield pd.DataFrame({
                    "copy": frame.copy_key.iloc[first:stop].to_numpy(), "shingles": [x.tobytes() for x in of_text],
                    "length": np.diff(begin), "parity": [_parity(x) for x in of_text],
                })

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            alike = [aligned_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), similarity) >= similarity for x, y in zip(frame.of_a, frame.of_b)]
            yield frame.loc[alike, ["a", "b"]]

    sketches = texts.mapInPandas(sketch, "copy string, samples array<long>")
    banded = sketches.groupBy("copy").agg(F.first("samples").alias("samples")).select("copy", F.posexplode("samples").alias("k", "sample"))
    groups = banded.groupBy("k", "sample").agg(F.count("*").alias("n")).where("n > 1")
    banded = banded.join(groups, ["k", "sample"]).checkpoint()
    shingles = texts.join(banded.select(F.col("copy").alias("copy_key")).distinct(), "copy_key", "left_semi")
    shingles = shingles.mapInPandas(shingle, "copy string, shingles binary, length long, parity array<long>").dropDuplicates(["copy"]).checkpoint()

    def alike(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(shingles.select(F.col("copy").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(shingles.select(F.col("copy").alias("b"), F.col("shingles").alias("of_b")), "b")
            .mapInPandas(compare, "a string, b string")
        )

    agreeing = banded.groupBy("copy").agg(F.sum("n").alias("agreeing"))
    ranked = banded.join(agreeing, "copy")
    chosen = F.struct(F.xxhash64("copy", "k").alias("h"), "copy")
    central = F.struct("agreeing", F.xxhash64("copy").alias("h"), "copy")
    leaders = ranked.groupBy("k", "sample").agg(F.min(chosen).alias("chosen"), F.max(central).alias("central"))
    pairs = (
        banded.join(leaders, ["k", "sample"]).select("copy", F.explode(F.array("chosen.copy", "central.copy")).alias("other")).where("copy != other")
        .select(F.least("copy", "other").alias("a"), F.greatest("copy", "other").alias("b")).distinct()
    )
    links = alike(pairs).checkpoint()
    roots = components(links).withColumnRenamed("node", "copy").checkpoint()
    apart = _apart(ranked.join(roots, "copy", "left").withColumn("root", F.coalesce("root", "copy")), shingles.drop("shingles"), similarity)
    late = alike(apart).checkpoint()
    return links.union(late), _joined(roots, late)


def _apart(ranked: DataFrame, measures: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a, b`` that share a group but no class, without those that lengths or parities prove unlike.

    The class of a group's central text, often most of the group, is not
    paired with itself.
    """
    # alike texts are in the same band of lengths or in neighbouring ones
    band = F.floor(F.log(F.col("length").cast("double")) / (1e-9 - math.log(similarity)))
    main = ranked.groupBy("k", "sample").agg(F.max(F.struct("agreeing", "root")).alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
    main = main.where("low != high").select("k", "sample", F.col("main.root").alias("main"))
    placed = ranked.join(main, ["k", "sample"]).withColumn("is_main", F.col("root") == F.col("main")).join(measures.withColumn("band", band), "copy")
    one, two = (placed.select("k", "sample", "band", F.struct("copy", "root", "is_main", "length", "parity").alias(c)) for c in "xy")
    two = two.where("not y.is_main").withColumn("band", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))))
    differing = reduce(add, (F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)))
    most = (1 - similarity) / (1 + similarity) * (F.col("x.length") + F.col("y.length")) + 1e-6
    pairs = one.join(two, ["k", "sample", "band"]).where("x.root != y.root and (x.is_main or x.copy < y.copy)").where(differing <= most)
    return pairs.select(F.least("x.copy", "y.copy").alias("a"), F.greatest("x.copy", "y.copy").alias("b")).distinct()


def _joined(roots: DataFrame, late: DataFrame) -> DataFrame:
    """The roots after more links: only the classes that these join are worked out anew."""
    ends = late.select(F.explode(F.array("a", "b")).alias("copy")).distinct()
    known = roots.join(ends, "copy", "full").select("copy", F.coalesce("root", "copy").alias("root")).checkpoint()
    between = late
    for end in "ab":
        between = between.join(known.select(F.col("copy").alias(end), F.col("root").alias(f"root_{end}")), end)
    merged = components(between.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    tops = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return known.join(tops, "root", "left").select("copy", F.coalesce("top", "root").alias("root"))


def with_classes(documents: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` among a document's exact and near copies, and ``n_links``.

    Classes join everything that a chain of links connects.  ``n_links``
    counts the different texts that the document's text was found alike to; texts
    that other links already connect are not compared again.
    Texts that are null, empty or blank are copies of nothing: each is in a
    class of its own.  Other columns pass through; existing columns of these
    two names are replaced.
    """
    return _with_roots(documents.drop("class_id", "n_links"), similarity, shingle_words).select("row.*", "class_id", "n_links")


def _with_roots(documents: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Each document as a struct ``row``, its class as ``with_classes`` adds it, and the text's ``copy_key``.

    Texts of different classes never share a ``copy_root``.
    """
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", "text", copy_key().alias("copy_key"))
    links, roots = _links(keyed.where("copy_key is not null").select("copy_key", "text"), similarity, shingle_words)
    counts = links.select(F.explode(F.array("a", "b")).alias("copy_key")).groupBy("copy_key").agg(F.count("*").alias("n_links"))
    roots = roots.withColumnRenamed("copy", "copy_key").join(counts, "copy_key")
    firsts = keyed.where("copy_key is not null").groupBy("copy_key").agg(F.min("doc_id").alias("first_id")).join(roots, "copy_key", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "copy_key")).checkpoint()
    classes = firsts.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = firsts.join(classes, "root").select("copy_key", "class_id", "n_links", F.col("root").alias("copy_root"))
    return (
        keyed.join(found, "copy_key", "left")
        .withColumn("class_id", F.when(F.col("copy_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .drop("text")
    )


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each class, the one with the smallest ``doc_id``.

    Rows that repeat both id and text count once.  Blank texts and documents
    without an id all stay.
    """
    classed = _with_roots(documents, similarity, shingle_words)
    alone = F.col("doc_id").isNull() | F.col("copy_key").isNull()
    first = classed.where(~alone & (F.col("doc_id") == F.col("class_id"))).dropDuplicates(["copy_root"])
    return first.unionByName(classed.where(alone)).select("row.*")
