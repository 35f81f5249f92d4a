"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Pieces are placed from the longest to the shortest, each
into the open sequence that still holds it in every respect and fits best.

All pieces of one length are alike, so the plan is made from the number of
pieces of each length, which is a table no longer than the token capacity.
Pieces then look up their place by their rank among those of equal length.
The result is that of one best-fit run over the whole corpus, while no task
sees more than its share of it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words whose ids a worker remembers at most, and characters of texts whose new words are encoded together.
REMEMBERED_WORDS, BLOCK_CHARS = 700_000, 1 << 16
_remembered: dict[str, bytes] = {}
#: A punctuation mark after a letter, where a word surely ends.
_MARK = re.compile(r"[.,;:!?](?<=[A-Za-z].)")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer that reads special tokens as text and works in the calling thread alone.

    Spark runs a worker on every core already.  Threads of the tokenizer's own
    would spend more time on sharing out a text's few new words than on encoding them.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of whole texts of about ``BLOCK_CHARS`` characters; a null text counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text if isinstance(text, str) else "")
        size += len(held[-1])
        if size > BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text, four bytes each; words not met before are encoded once for all texts."""
    parts = [_MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ") for text in texts]
    words = set().union(*parts)
    fresh = list(words.difference(_remembered))
    if len(_remembered) + len(fresh) > REMEMBERED_WORDS:
        _remembered.clear()
        fresh = list(words)
    for word, code in zip(fresh, tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
        ids = code.ids
        _remembered[word] = struct.pack(f"<{len(ids)}I", *ids)
    return [b"".join(map(_remembered.__getitem__, own)) for own in parts]


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` into pieces.

    Each text's ids are followed by ``end_id``; a null text counts as empty.
    Returns ``doc_id, piece, start, length, ids_crc32`` for each piece.  The
    tokenizer must drop white space and part letters from punctuation, as words
    and the marks after them are encoded one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    step = 4 * capacity

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            out = []
            for block in _blocks(texts):
                for codes in _encoded(tokenizer, block):
                    ids = codes + end
                    out.append([(i // 4, min(len(ids) - i, step) // 4, zlib.crc32(ids[i : i + step])) for i in range(0, len(ids), step)])
            yield pd.Series(out)

    return documents.select("doc_id", F.posexplode(cut("text")).alias("piece", "cut")).select("doc_id", "piece", "cut.*")


def plan(
    counts: dict[int, int], tokens: int, documents: int, cost: int, weights: tuple[float, float, float], by: str = "norm"
) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces: (length, first rank, pieces, first sequence, offset).

    ``by`` chooses among the sequences with room for a piece: ``norm`` takes
    the one whose weighted room would be least afterwards, ``dot`` the one
    whose weighted room is most in line with the piece.
    """
    capacity = np.array([tokens, documents, cost], np.int64)
    scale = np.array(weights) / capacity
    room, size, first = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length * length]), counts[length], 0
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities")
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                after = (room[fits] - need) * scale
                value = (after**2).sum(axis=1) if by == "norm" else -((room[fits] * scale) @ (need * scale))
                best = fits[np.argmin(value)]
            else:
                each = int((capacity // np.maximum(need, 1)).min())
                room, size, first = np.vstack([room, capacity]), np.append(size, -(-left // each)), np.append(first, opened)
                best, opened = len(size) - 1, opened + int(size[-1])
            n = int(min(left, size[best]))
            places.append((length, rank, n, int(first[best]), int(tokens - room[best, 0])))
            if n < size[best]:
                room, size, first = np.vstack([room, room[best]]), np.append(size, size[best] - n), np.append(first, first[best] + n)
                size[best] = n
            room[best] -= need
            rank, left = rank + n, left - n
        if len(room) and not length % 16:
            live = (room > 0).all(axis=1)
            room, size, first = room[live], size[live], first[live]
    return places


def pack(
    pieces: DataFrame, tokens: int, documents: int | None = None, cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0), by: str = "norm", rows_per_part: int = 500_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``tokens``.

    Without ``documents`` or ``cost`` only the tokens limit a sequence.
    Repeated rows are packed each on its own; an empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = max(8, sum(counts.values()) // rows_per_part)
    places = plan(counts, tokens, documents or tokens, cost or tokens * tokens, weights, by)
    table = pieces.sparkSession.createDataFrame(places, "length long, from_rank long, n long, from_sequence long, offset long")
    names = [c for c in pieces.columns]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = sizes.select("length", "part", before.alias("begin"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(*names)) - 1)
    ranked = ranked.join(begins, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("begin"))
    # the table of places depends on the capacities alone, not on the number of documents
    place = F.broadcast(table.withColumnRenamed("length", "of_length"))
    found = ranked.join(place, (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("from_rank") + F.col("n")))
    return found.select(*names, (F.col("from_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset")
