"""Removal of recurring lines by a fixed-depth tree of line templates.

A line is split into tokens; tokens with digits are variable fields.  The
number of tokens and the first tokens lead to a leaf of the tree, which holds
templates.  A line joins the first template that it agrees with at enough
places, and places where they differ become variable.

Documents that are copies of each other share their lines for that reason
alone.  So each document that has a line of some template is compared with one
of them: if all but a few strays are its copies, the lines stay; if not, the
template is boilerplate and its lines go from every document.  Both the share of common
lines and a MinHash signature of the words tell copies, as one other word
changes a whole line but little of a text.

Only leaves that two documents reach can hold recurring lines, so most lines
are left out before the tree grows.  It grows in two levels: parts of each leaf
in parallel, then the parts' templates together, so that a leaf with very many
lines is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import words

LEADING_TOKENS = 2
LEAF_PARTS = 16
MEMBERS_PER_ROW = 10_000
_DIGITS = np.array([48 <= i <= 57 for i in range(256)])
#: MinHash values of a text's signature, over its words.
SIGNATURE = 96
#: How far a signature's likeness may be off, three standard deviations; in doubt, two texts are copies and keep their lines.
SIGNATURE_ERROR = 0.15
#: Share of a group of copies that may have strayed so far from one of them that it no longer shows.
STRAYS = 0.05
_LINES = "row_key long, line_no int, line long, leaf long, n_tokens int"
_TEMPLATES = "leaf long, tokens binary, first_key long, last_key long, members array<long>"


def row_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A key of a document row; rows equal in id and text share one."""
    return F.xxhash64(doc_id, F.coalesce(F.col(text), F.lit("")))


def _split(frame: pd.DataFrame, min_tokens: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Lines with at least ``min_tokens`` tokens, all token hashes (0: variable) and where each line's begin."""
    texts = [t.split("\n") if isinstance(t, str) else [] for t in frame.text]
    counts = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lines = [line for t in texts for line in t]
    keys = frame.row_key.to_numpy()
    for first, stop, block in words.blocks(lines, words.SPACES, lower=False):
        digits = np.concatenate([[0], np.cumsum(_DIGITS[block.data])])
        h = np.where(digits[block.ends] > digits[block.starts], np.uint64(0), block.hashes() | np.uint64(1))
        begin, n = block.first_word[:-1], np.diff(block.first_word)
        use = np.flatnonzero(n >= max(min_tokens, 1))
        if not len(use):
            continue
        place = (np.arange(len(h)) - np.repeat(begin, n)).astype(np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(h + place * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
        begin, n = begin[use], n[use]
        leaf = n.astype(np.uint64)
        for k in range(LEADING_TOKENS):
            leaf = words.mix(leaf + np.where(n > k, h[np.minimum(begin + k, len(h) - 1)], np.uint64(0)))
        of = owner[first:stop][use]
        out = pd.DataFrame({
            "row_key": keys[of], "line_no": number[first:stop][use].astype(np.int32), "line": (sums[begin + n] - sums[begin]).view(np.int64),
            "leaf": leaf.view(np.int64), "n_tokens": n.astype(np.int32),
        })
        yield out, (h >> np.uint64(32)).astype("<u4"), begin


def _grow(tree: list[list], tokens: np.ndarray, keys: tuple[int, int], members: list[int], similarity: float) -> None:
    """Put a line, or a template of a part, under the first template of its leaf that it agrees with."""
    for found in tree:
        same = found[0] == tokens
        if same.mean() >= similarity:
            found[0] = np.where(same, tokens, 0).astype("<u4")
            found[1], found[2] = min(found[1], keys[0]), max(found[2], keys[1])
            found[3].extend(members)
            return
    tree.append([tokens, *keys, list(members)])


def _rows(leaf: int, tree: list[list]) -> Iterator[tuple]:
    for tokens, first, last, members in tree:
        for i in range(0, len(members), MEMBERS_PER_ROW):
            yield leaf, tokens.tobytes(), first, last, members[i : i + MEMBERS_PER_ROW]


def recurring_lines(documents: DataFrame, lines: DataFrame, similarity: float, min_tokens: int) -> DataFrame:
    """``line, template``: hashes of all lines whose template occurs in two or more different documents.

    Takes ``row_key`` and ``text``, and all ``lines`` of these documents.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for found, hashes, begin in _split(frame, min_tokens):
                # one row for each distinct line of the block
                at = np.unique(found.line.to_numpy(), return_index=True)[1]
                kept = found.iloc[at]
                tokens = [hashes[b : b + n].tobytes() for b, n in zip(begin[at], kept.n_tokens)]
                yield pd.DataFrame({"leaf": kept.leaf.to_numpy(), "line": kept.line.to_numpy(), "tokens": tokens})

    def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf, tree, rows = None, [], []
        for frame in frames:
            for own, tokens, first, last, members in zip(frame.leaf, frame.tokens, frame.first_key, frame.last_key, frame.members):
                if own != leaf:
                    rows += _rows(leaf, tree)
                    leaf, tree = own, []
                _grow(tree, np.frombuffer(tokens, "<u4"), (first, last), list(members), similarity)
            yield pd.DataFrame(rows, columns=["leaf", "tokens", "first_key", "last_key", "members"])
            rows = []
        yield pd.DataFrame(list(_rows(leaf, tree)), columns=["leaf", "tokens", "first_key", "last_key", "members"])

    ends = lines.groupBy("leaf", "line").agg(F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"))
    shared = lines.groupBy("leaf").agg(F.min("row_key").alias("a"), F.max("row_key").alias("b")).where("a != b").select("leaf").checkpoint()
    tokens = documents.select("row_key", "text").mapInPandas(read, "leaf long, line long, tokens binary").join(shared, "leaf", "left_semi")
    distinct = tokens.groupBy("leaf", "line").agg(F.min("tokens").alias("tokens")).join(ends, ["leaf", "line"])
    rows = distinct.select("leaf", "tokens", "first_key", "last_key", F.array("line").alias("members"))
    # sorted rows make the same templates in every run and let a task hold one leaf at a time
    parts = rows.repartition("leaf", F.pmod(F.col("members")[0], F.lit(LEAF_PARTS))).sortWithinPartitions("leaf", "tokens").mapInPandas(grow, _TEMPLATES)
    templates = parts.repartition("leaf").sortWithinPartitions("leaf", "tokens", "members").mapInPandas(grow, _TEMPLATES)
    return templates.where("first_key != last_key").select(F.explode("members").alias("line"), F.xxhash64("leaf", "tokens").alias("template"))


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MinHash signatures of the texts' words."""
    for frame in frames:
        for first, stop, block in words.blocks(frame.text):
            # each text's words and an end mark, so that no text is without an element
            counts = np.diff(block.first_word) + 1
            begin = np.cumsum(counts) - counts
            marked = np.zeros(counts.sum(), np.uint64)
            marked[np.delete(np.arange(len(marked)), begin + counts - 1)] = block.hashes()
            out = np.empty((len(counts), SIGNATURE), "<u4")
            for k in range(SIGNATURE):
                mixed = (marked ^ np.uint64(0xA24BAED4963EE407 * (k + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0x9FB21C651E98DF25)
                out[:, k] = np.minimum.reduceat(mixed >> np.uint64(32), begin)
            yield pd.DataFrame({"row_key": frame.row_key.iloc[first:stop].to_numpy(), "signature": [x.tobytes() for x in out]})


def _copies(pairs: DataFrame, hits: DataFrame, lines: DataFrame, documents: DataFrame, copy_share: float) -> DataFrame:
    """Those of ``pairs`` (``row_key``, ``leader``) whose documents are copies of each other."""
    # two texts of one length that share this part of each are so much alike
    least = copy_share / (2 - copy_share)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            alike = []
            for i in range(len(f)):
                same = (np.frombuffer(f.signature.iat[i], "<u4") == np.frombuffer(f.other_signature.iat[i], "<u4")).mean() >= least - SIGNATURE_ERROR
                if not same:
                    _, a, b = np.intersect1d(f.own.iat[i], f.other.iat[i], assume_unique=True, return_indices=True)
                    common = np.minimum(f.sizes.iat[i][a], f.other_sizes.iat[i][b]).sum()
                    same = common >= least * (f.n.iat[i] + f.other_n.iat[i] - common)
                alike.append(bool(same))
            yield f.loc[alike, ["row_key", "leader"]]

    per_template = hits.groupBy("row_key", "template").agg(F.sum("n_tokens").alias("n"))
    own = per_template.groupBy("row_key").agg(F.collect_list(F.struct("template", "n")).alias("x")).select("row_key", F.col("x.template").alias("own"), F.col("x.n").alias("sizes"))
    totals = lines.groupBy("row_key").agg(F.sum("n_tokens").alias("n"))
    signed = documents.select("row_key", "text").mapInPandas(_signatures, "row_key long, signature binary").dropDuplicates(["row_key"])
    profiles = own.join(totals, "row_key").join(signed, "row_key").checkpoint()
    leaders = profiles.select(
        F.col("row_key").alias("leader"), F.col("own").alias("other"), F.col("sizes").alias("other_sizes"), F.col("n").alias("other_n"), F.col("signature").alias("other_signature")
    )
    return pairs.join(profiles, "row_key").join(leaders, "leader").mapInPandas(compare, "row_key long, leader long")


def drop_recurring_lines(documents: DataFrame, similarity: float = 0.7, min_tokens: int = 3, copy_share: float = 0.5) -> DataFrame:
    """Take boilerplate lines out of ``text`` and count them in ``n_dropped_lines``.

    A line is boilerplate if its template occurs in two or more documents that
    are not copies of each other; copies share ``copy_share`` of their text.
    Among very many copies, up to one in twenty other documents with the line
    don't make it boilerplate.
    Lines that only copies share stay, for a near-duplicate operator to judge.
    Lines of fewer than ``min_tokens`` tokens always stay.  Null and empty
    texts, repeated rows and extra columns pass through unchanged; an existing
    ``n_dropped_lines`` is replaced.
    """
    keyed = documents.select(row_key().alias("row_key"), "text")

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lines, _, _ in _split(frame, min_tokens):
                yield lines

    # rows that repeat a document give its lines once
    lines = keyed.mapInPandas(places, _LINES).distinct().checkpoint()
    recurring = recurring_lines(keyed, lines, similarity, min_tokens)
    hits = lines.join(recurring, "line").select("row_key", "line_no", "n_tokens", "template").checkpoint()
    # a document with few such lines leads, as many others may be compared with it
    size = hits.groupBy("row_key").agg(F.floor(F.log2(F.count("*"))).alias("size"))
    leaders = hits.join(size, "row_key").groupBy("template").agg(F.min(F.struct("size", "row_key"))["row_key"].alias("leader"))
    led = hits.select("row_key", "template").distinct().join(leaders, "template").where("row_key != leader").checkpoint()
    copies = _copies(led.select("row_key", "leader").distinct(), hits, lines, keyed, copy_share)
    judged = led.join(copies.withColumn("copy", F.lit(1)), ["row_key", "leader"], "left").groupBy("template").agg(F.count("*").alias("n"), F.count("copy").alias("n_copies"))
    boilerplate = judged.where(F.col("n") - F.col("n_copies") > STRAYS * F.col("n")).select("template")
    drops = hits.join(boilerplate, "template", "left_semi").groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    own = documents.drop("n_dropped_lines")
    return own.select(F.struct("*").alias("row"), row_key().alias("row_key")).join(drops, "row_key", "left").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in own.columns),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped_lines"),
    )
