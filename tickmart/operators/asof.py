"""As-of join: each row with the last row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a time range in milliseconds: one day.
RANGE_MS = 86_400_000


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, ties: Sequence[str] = (), range_ms: int = RANGE_MS) -> DataFrame:
    """Add ``last``, a struct of the ``right`` row with the greatest ``time`` not after the left row's.

    Both sides have the key columns ``by`` and ``time`` in whole milliseconds.
    Among right rows of one time the greatest by ``ties``, then by the remaining
    columns, is taken; nulls count least.  ``last`` is null where there is none,
    however far back.  Null keys or times match nothing.

    Rows of both sides are sorted together within ranges of time, so the busiest
    key is spread over as many tasks as it has ranges.  Only the last row of each
    range is carried into later ones.
    """
    order = [time, *ties, *(c for c in right.columns if c not in (time, *ties, *by))]
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in (*by, time)))
    row, match = F.struct(*left.columns), F.struct(*order)
    in_range = F.floor(F.col("_time") / range_ms)
    offers = right.where(known).select(*by, F.col(time).alias("_time"), match.alias("_last"))
    asks = left.where(known).select(*by, F.col(time).alias("_time"), row.alias("_row"))
    both = offers.unionByName(asks, allowMissingColumns=True).withColumn("_range", in_range)

    # a right row sorts before the left rows of its time
    earlier = Window.partitionBy(*by, "_range").orderBy("_time", F.col("_row").isNotNull(), "_last")
    placed = both.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)).where("_row is not null")

    # the last right row of each range, carried to ranges that have left rows; one row per key and range
    ends = both.groupBy(*by, "_range").agg(F.max("_last").alias("_end"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    found = placed.join(carried, [*by, "_range"]).select("_row.*", F.coalesce("_last", "_carried").alias("last"))
    return found.unionByName(left.where(~F.coalesce(known, F.lit(False))), allowMissingColumns=True)
