"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A word's bytes become an array of token ids, and a fold joins the neighbours
with the lowest rank until none can be joined.  Ranks come from a literal table
of all pairs that the vocabulary can join.  Only distinct words are folded:
those of a bounded sample once for all tasks, and each batch of documents adds
the words that the sample lacks.  What is remembered affects speed alone.
Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: The split pattern of the public tokenizers, with white space as Unicode defines it.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPACES_TOGETHER = regex.compile(r"\p{White_Space}{2}|^\p{White_Space}|\p{White_Space}$|\x00")

SAMPLED_TEXTS = 20_000
REMEMBERED_WORDS = 250_000
_SLOT_BITS, _GROUP_BITS = 18, 15
_NEVER = -1


def read_ranks(lines: list[str]) -> list[bytes]:
    """Token bytes in order of rank, from lines of base64 bytes and rank."""
    pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(a) for a, _ in sorted(pairs, key=lambda p: int(p[1]))]


def _pair_table(tokens: list[bytes]) -> tuple[int, list[int], list[int]]:
    """A perfect hash table of joinable pairs.

    Returns the fold that turns a key into its place, a shift of the places
    for each group of keys, and key and rank in each slot.
    """
    of = {t: i for i, t in enumerate(tokens)}
    keys, ranks = [], []
    for rank, token in enumerate(tokens):
        for i in range(1, len(token)):
            if token[:i] in of and token[i:] in of:
                keys.append(of[token[:i]] << 16 | of[token[i:]])
                ranks.append(rank)
    groups: dict[int, list[tuple[int, int]]] = {}
    for key, rank in zip(keys, ranks):
        groups.setdefault((key ^ key >> 13) & ((1 << _GROUP_BITS) - 1), []).append((key, rank))
    rng = np.random.default_rng(3)
    shifts, slots = [0] * (1 << _GROUP_BITS), [_NEVER] * (1 << _SLOT_BITS)
    fold = next(f for f in range(2, 16) if f != 13 and all(len({_place(k, f) for k, _ in own}) == len(own) for own in groups.values()))
    for group, own in sorted(groups.items(), key=lambda g: -len(g[1])):
        places = [_place(key, fold) for key, _ in own]
        shift = next(s for s in map(int, rng.integers(0, 1 << _SLOT_BITS, 100_000)) if all(slots[p ^ s] == _NEVER for p in places))
        shifts[group] = shift
        for place, (key, rank) in zip(places, own):
            slots[place ^ shift] = key << 16 | rank
    return fold, shifts, slots


def _place(key: int, fold: int) -> int:
    return (key ^ key >> fold) & ((1 << _SLOT_BITS) - 1)


def encode_words(word: Column, tokens: list[bytes]) -> Column:
    """The token ids of one piece of text that the split pattern gave, as an array of longs."""
    def then(value: Column, step) -> Column:
        return F.transform(F.array(value), step)[0]

    def bits(n: int) -> Column:
        return F.lit((1 << n) - 1).cast("bigint")

    fold, *table = _pair_table(tokens)
    shifts, slots = (F.from_json(F.lit(json.dumps(x)), "array<bigint>") for x in table)
    of = {t: i for i, t in enumerate(tokens)}
    bytes_ids = F.from_json(F.lit(json.dumps([of[bytes([i])] for i in range(256)])), "array<bigint>")
    none = F.lit(1 << 40).cast("bigint")

    def rank(left: Column, right: Column) -> Column:
        def found(key: Column) -> Column:
            shift = shifts[key.bitwiseXOR(F.shiftright(key, 13)).bitwiseAND(bits(_GROUP_BITS))]
            slot = slots[key.bitwiseXOR(F.shiftright(key, fold)).bitwiseAND(bits(_SLOT_BITS)).bitwiseXOR(shift)]
            return F.when(F.shiftright(slot, 16) == key, slot.bitwiseAND(bits(16))).otherwise(none)

        return then(F.shiftleft(left, 16).bitwiseOR(right), found)

    def join(state: Column, _: Column) -> Column:
        ids = state.ids

        def at_lowest(ranks: Column) -> Column:
            lowest = F.array_min(ranks)

            def joined(i: Column) -> Column:
                return F.concat(F.slice(ids, F.lit(1), i - 1), F.array(lowest), F.slice(ids, i + 2, F.size(ids)))

            done = F.struct(ids.alias("ids"), F.lit(False).alias("open"))
            return F.when(lowest < none, F.struct(then(F.array_position(ranks, lowest).cast("int"), joined).alias("ids"), F.lit(True).alias("open"))).otherwise(done)

        ranks = F.zip_with(ids, F.slice(ids, F.lit(2), F.size(ids)), lambda a, b: F.when(b.isNotNull(), rank(a, b)))
        return F.when(state.open, then(ranks, at_lowest)).otherwise(state)

    single = F.transform(F.split(F.decode(word.cast("binary"), "ISO-8859-1"), ""), lambda c: bytes_ids[F.ascii(c)])
    start = F.struct(single.alias("ids"), F.lit(True).alias("open"))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, join, lambda s: s.ids)


def _units(text: str) -> list[str]:
    """The text cut where the split pattern surely cuts too: before a single space and around a line end."""
    if _SPACES_TOGETHER.search(text):
        return PATTERN.findall(text)
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


def with_tokens(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` of the comma-joined ids and ``decoded_sha256`` to every document.

    Whole texts are encoded without special tokens, as one would with the
    public library of the same vocabulary.  A null text counts as empty.
    """
    spark = documents.sparkSession
    own = documents.drop("n_tokens", "ids_sha256", "decoded_sha256")
    n = max(1, own.count())
    sample = own.where("text is not null").select("text").sample(min(1.0, SAMPLED_TEXTS / n), 17)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = Counter(u for t in frame.text for u in _units(t))
            pieces = Counter()
            for unit, times in units.items():
                for piece in PATTERN.findall(unit):
                    pieces[piece] += times
            yield pd.DataFrame({"word": list(pieces), "n": list(pieces.values())})

    common = sample.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(REMEMBERED_WORDS)
    common = common.repartition(spark.sparkContext.defaultParallelism).select("word", encode_words(F.col("word"), tokens).alias("ids"))
    known = common.select("word", F.array_join("ids", ",").alias("ids")).toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in known.columns))))
    del known
    names = ["row", "n_tokens", "ids_sha256", "decoded_sha256"]
    schema = StructType([StructField("row", own.schema), *(StructField(c, k) for c, k in zip(names[-3:], (LongType(), StringType(), StringType())))])
    decoder = spark.sparkContext.broadcast({str(i): t for i, t in enumerate(tokens)})

    @F.pandas_udf("array<string>")
    def fresh_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        remembered, seen = shared.value, set()
        for texts in batches:
            units = set()
            for text in texts:
                if isinstance(text, str) and text:
                    units.update(_units(text))
            units -= seen
            fresh = set()
            for unit in units - remembered.keys():
                new = [p for p in PATTERN.findall(unit) if p not in remembered]
                fresh.update(new)
                if not new and len(seen) < REMEMBERED_WORDS:
                    seen.add(unit)
            yield pd.Series([list(fresh)] + [None] * (len(texts) - 1), dtype=object)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered, table, fresh, cache = shared.value, decoder.value, {}, {}
        for batch in batches:
            rows = []
            whole = batch.column("row")
            for text, new, own_codes in zip(*(c.to_pylist() for c in (whole.field("text"), batch.column("fresh"), batch.column("codes")))):
                if new is not None:
                    fresh, cache = dict(zip(new, own_codes)), {}
                ids = ""
                if isinstance(text, str) and text:
                    units = [u for u in _units(text) if u]
                    for unit in set(units).difference(cache):
                        cache[unit] = remembered.get(unit) or ",".join(remembered.get(p) or fresh[p] for p in PATTERN.findall(unit))
                    ids = ",".join(map(cache.__getitem__, units))
                parts = ids.split(",") if ids else []
                rows.append((len(parts), sha256(ids.encode()).hexdigest(), sha256(b"".join(map(table.__getitem__, parts))).hexdigest()))
            added = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))] if rows else [pa.array([], pa.int64()), *2 * [pa.array([], pa.string())]]
            yield pa.RecordBatch.from_arrays([whole, *added], names)

    folded = own.select(F.struct("*").alias("row"), fresh_words("text").alias("fresh")).withColumn(
        "codes", F.transform("fresh", lambda w: F.array_join(encode_words(w, tokens), ","))
    )
    return folded.mapInArrow(assemble, schema).select("row.*", *names[1:])
