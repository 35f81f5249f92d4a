"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Every shingle of words is hashed once and its hash falls into a bin by its
highest bits; a bin keeps its smallest hash.  An empty bin borrows from the
first filled bin in a fixed random order of its own, which keeps the estimate
unbiased (optimal densification).  Only a few low-order bits of each bin are
stored, and the likeness corrects for bits that agree by chance.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.session import fresh_folder

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 6
#: One character for each value of the stored bits.
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+-"
#: Bins that an empty bin asks one by one before it searches the rest of its order at once.
ASKED = 8
_REST = (1 << (64 - BIN_BITS)) - 1
_ID_BLOCK_BITS = 16


def _literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a whole text as a string, one digit for each bin.

    Words are separated by white space.  A text with fewer words than a shingle
    has one shingle; a null text counts as empty.
    """
    rng = random.Random(11)
    orders = [[b, *rng.sample([x for x in range(BINS) if x != b], BINS - 1)] for b in range(BINS)]
    ends = sorted(_signed((b << (64 - BIN_BITS)) | _REST) for b in range(BINS))
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " "), "")
    n = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))

    def with_words(own: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(own) - (shingle_words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(own, i, shingle_words)))
        # the largest hash of every bin joins in, so each bin has an entry and an empty one only that
        return F.sort_array(F.concat(hashes, _literal(ends, "array<bigint>")))

    def first_of_bins(ordered: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("bigint")), ordered)
        firsts = F.zip_with(ordered, before, lambda x, y: F.when(F.coalesce(F.shiftright(x.bitwiseXOR(y), 64 - BIN_BITS) != 0, F.lit(True)), x))
        return F.array_compact(firsts)

    def stored(bins: Column) -> Column:
        digits = F.split(F.lit(DIGITS), "")
        rest, low = F.lit(_REST), F.lit((1 << STORED_BITS) - 1).cast("bigint")

        def filled(b: Column) -> Column:
            return F.when(bins[b].bitwiseAND(rest) != rest, bins[b].bitwiseAND(low))

        def borrowed(order: Column) -> Column:
            others = F.filter(order, lambda b: filled(b).isNotNull())
            return digits[F.coalesce(*(filled(order[i]) for i in range(ASKED)), filled(others[0]))]

        return F.array_join(F.transform(_literal(orders, "array<array<int>>"), borrowed), "")

    def then(value: Column, step) -> Column:
        return F.transform(F.array(value), step)[0]

    return then(then(then(words, with_words), first_of_bins), stored)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, x))
    chance = 2.0**-STORED_BITS
    return F.greatest((F.size(F.array_compact(same)) / F.lit(BINS) - chance) / (1 - chance), F.lit(0.0))


def following(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` in descending order of the ids; the first follows the last.

    Ids are compared within blocks, then the blocks' largest ids within blocks
    of blocks, so no task sorts all ids.
    """
    largest = ids.agg(F.max("doc_id")).first()[0]

    def level(rows: DataFrame, above: int) -> DataFrame:
        own = Window.partitionBy("block").orderBy(F.desc("key"))
        # the last level has one row for each 2**32 ids, so one task takes them all
        block = F.shiftright("key", _ID_BLOCK_BITS) if above else F.lit(0)
        found = rows.withColumn("block", block).withColumn("next_id", F.lead("top").over(own))
        if not above:
            return found.select("key", F.coalesce("next_id", F.lit(largest)).alias("next_id"))
        later = level(found.groupBy(F.col("block").alias("key")).agg(F.max("top").alias("top")), above - 1)
        later = later.select(F.col("key").alias("block"), F.col("next_id").alias("later"))
        return found.join(later, "block").select("key", F.coalesce("next_id", "later").alias("next_id"))

    return level(ids.select(F.col("doc_id").alias("key"), F.col("doc_id").alias("top")), 2).withColumnRenamed("key", "doc_id")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last third replaced by the start of the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Documents follow each other by descending
    ``doc_id``, which must be unique; rows without an id are left out.  A null
    text counts as empty, and a document alone in the table follows itself.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    folder = fresh_folder(spark, "fingerprints")
    texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    sizes = prints.select("doc_id", "n_chars")
    links = following(sizes.select("doc_id")).join(sizes, "doc_id").checkpoint()
    asked = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"))
    tails = texts.join(asked, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("substring(text, 1, wanted)").alias("tail"), "wanted")
    edited = texts.join(tails, "doc_id").select("doc_id", F.concat(F.expr("substring(text, 1, char_length(text) - wanted)"), "tail").alias("edited"))
    edited = edited.select("doc_id", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    following_prints = links.select("doc_id", "next_id").join(prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")), "next_id")
    return edited.join(prints, "doc_id").join(following_prints, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
