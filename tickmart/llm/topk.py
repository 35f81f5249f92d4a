"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks, each with a sorted list for every dimension
(:mod:`tickmart.llm.threshold`).  Queries are dealt into larger blocks, so a
task holds one block of each however many there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.threshold import ANY_SCORE, block_lists

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 65_536


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    Takes ``vec_id`` and ``vector`` (an array of whole numbers).  Ties go to
    the smaller id.  Rows with a null id or vector take no part; rows that
    repeat an id and vector count once.  Only vectors of a query's own length
    are compared with it.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("is_query")).dropDuplicates(["vec_id", "vector"]).checkpoint()
    n, n_queries = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    block, query_block = (F.pmod(F.xxhash64("vec_id", F.lit(i)), F.lit(m)) for i, m in enumerate((blocks, query_blocks)))
    candidates = rows.withColumn("block", block).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
    queries = rows.where("is_query").withColumn("query_block", query_block).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            lists = block_lists(own.vec_id, own.vector, asked.vector)
            for query_id, query in zip(asked.vec_id, asked.vector):
                out += [(query_id, *found) for found in lists.search(query, k, [ANY_SCORE], lists.ids == query_id)[0]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (
        candidates.select("width", "block", "query_block", "vec_id", "vector").groupBy("width", "block", "query_block")
        .cogroup(queries.select("width", "block", "query_block", "vec_id", "vector").groupBy("width", "block", "query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
