"""Row numbers within groups that may be arbitrarily large.

``row_number()`` over ``Window.partitionBy(group)`` sorts each whole group
in one task, so a group holding a third of all rows would land on a single
executor.  :func:`group_row_number` gives the same numbers with a
distributed sort instead:

1. range-partition the rows by (group, order...): a large group is split
   over many partitions by the sampled range bounds;
2. number rows within each (partition, group) piece — pieces are at most
   one partition in size;
3. count rows per (partition, group) — a table with at most one row per
   partition plus one per group boundary — and turn the counts into
   per-piece offsets with a running sum over partitions;
4. add the offset to the local number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.session import work_root

_PID = "__piece"


def group_row_number(
    df: DataFrame, group: str, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row in its ``group``
    by ``order`` (which must make the order total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    # The range bounds come from a sample, so the rows are dealt once, written, and read for both steps.
    ranged = df.repartitionByRange(n, F.col(group), *order).withColumn(_PID, F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(_PID, group).orderBy(*order))
    )
    pieces = ranged.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = pieces.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__rows").over(
                Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_PID, group, "__offset")
    return (
        local.join(offsets, [_PID, group], "inner")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop(_PID, "__local", "__offset")
    )
