"""Hard negatives: vectors of another label that score almost as high as a positive.

An anchor's positives are its best matches of the same label.  Each positive
opens a window of scores a little below its own, and the best vectors of other
labels inside that window are its hard negatives: close enough to teach
something, and not so close that they are likely to be mislabelled.

Both searches use the threshold algorithm (:mod:`tickmart.llm.threshold`).
Candidates are dealt into blocks and anchors into larger ones, so a task holds
one block of each however many rows a label has.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.threshold import ANY_SCORE, block_lists

BLOCK_VECTORS = 16_384
BLOCK_ANCHORS = 65_536


def _blocks(count: Column, size: int) -> Column:
    return F.greatest(F.ceil(count / size), F.lit(1)).cast("long")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def _deal(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), blocks)


def _search(own: DataFrame, asked: DataFrame, keys: list[str], search, schema: str) -> DataFrame:
    """Run ``search`` on each block of candidates together with each block of anchors."""
    fresh = asked.select(*(F.col(c).alias(c) for c in asked.columns))
    return own.groupBy(*keys).cogroup(fresh.groupBy(*keys)).applyInPandas(search, schema)


def _positives(own: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best matches in a block of one label for each of its anchors."""
    out = []
    if len(own) and len(asked):
        lists = block_lists(own.vec_id, own.vector, asked.vector)
        for anchor, vector in zip(asked.vec_id, asked.vector):
            out += [(anchor, *found) for found in lists.search(vector, k, [ANY_SCORE], lists.ids == anchor)[0]]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"]).astype("int64")


def _negatives(own: pd.DataFrame, asked: pd.DataFrame, k: int, least_pct: int, most_pct: int) -> pd.DataFrame:
    """The ``k`` best rows of a block inside each window of each anchor, none of the anchor's label."""
    out = []
    if len(own) and len(asked):
        lists = block_lists(own.vec_id, own.vector, asked.vector)
        labels = own.label.to_numpy()[lists.order]
        for anchor, label, vector, positives in zip(asked.vec_id, asked.label, asked.vector, asked.positives):
            scores = [(p["positive_id"], int(p["positive_score"])) for p in positives]
            windows = {(p, s): (-(-least_pct * s // 100), most_pct * s // 100) for p, s in scores}
            windows = {p: w for p, w in windows.items() if w[0] <= w[1]}
            found = lists.search(vector, k, list(windows.values()), labels == label) if windows else []
            out += [(anchor, *positive, *hit) for positive, hits in zip(windows, found) for hit in hits]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]).astype("int64")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_pct: int = 30, most_pct: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Takes ``vec_id``, ``vector`` (an array of whole numbers) and ``label``.
    For each anchor and each of its ``positives`` best matches of the same
    label, returns the ``negatives`` best rows of other labels whose score is
    between ``least_pct`` and ``most_pct`` per cent of the positive's.  Higher
    scores come first and ties go to the smaller id.

    Rows with a null id, vector or label take no part, rows that repeat all
    three count once, and only vectors of equal length are compared.  An anchor
    without positives, or whose windows are empty, gives no rows.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.col("label").isNotNull()
    rows = vectors.where(whole).select("vec_id", "vector", "label", F.size("vector").alias("width"), is_anchor.alias("is_anchor"))
    rows = rows.dropDuplicates(["vec_id", "vector", "label"]).checkpoint()

    # blocks within each label for the positives, so that a frequent label is many tasks' work
    by_label = ["width", "label"]
    sizes = rows.groupBy(*by_label).agg(
        _blocks(F.count("*"), BLOCK_VECTORS).alias("blocks"), _blocks(F.count_if("is_anchor"), BLOCK_ANCHORS).alias("anchor_blocks")
    )
    sized = rows.join(sizes, by_label)
    keys = [*by_label, "block", "anchor_block"]
    own = sized.withColumn("block", _deal(F.col("blocks"))).withColumn("anchor_block", _every(F.col("anchor_blocks")))
    asked = sized.where("is_anchor").withColumn("anchor_block", _deal(F.col("anchor_blocks"))).withColumn("block", _every(F.col("blocks")))
    near = _search(
        own.select(*keys, "vec_id", "vector"), asked.select(*keys, "vec_id", "vector"), keys,
        lambda a, b: _positives(a, b, positives), "anchor_id long, positive_id long, positive_score long",
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = rows.where("is_anchor").join(windows, "vec_id").checkpoint()

    # blocks over all labels for the negatives
    n, n_anchors = rows.count(), anchors.count()
    blocks, anchor_blocks = (_blocks(F.lit(count), size) for count, size in ((n, BLOCK_VECTORS), (n_anchors, BLOCK_ANCHORS)))
    keys = ["width", "block", "anchor_block"]
    own = rows.withColumn("block", _deal(blocks)).withColumn("anchor_block", _every(anchor_blocks))
    asked = anchors.withColumn("anchor_block", _deal(anchor_blocks)).withColumn("block", _every(blocks))
    found = _search(
        own.select(*keys, "vec_id", "vector", "label"), asked.select(*keys, "vec_id", "vector", "label", "positives"), keys,
        lambda a, b: _negatives(a, b, negatives, least_pct, most_pct),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
