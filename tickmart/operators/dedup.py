"""Keep one row per key, chosen by an ordering.

This is an aggregation, not a window: ``max(struct(order..., rest...))`` is
combined map-side before the shuffle, so a key holding a large share of all
rows (a hot pair, a repeated capture) never lands whole in one task.  The
struct puts the ordering columns first and every other column after them,
which settles ties deterministically and collapses identical rows.  In a
struct comparison null sorts lowest and NaN highest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` names existing columns, compared left to right, greatest wins.
    The remaining columns break any tie.  Column order is preserved.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.max(F.struct(*[F.col(c) for c in order + rest])).alias(_PICK)
    return df.groupBy(*keys).agg(picked).select(
        *[F.col(k) if k in keys else F.col(f"{_PICK}.{k}") for k in df.columns]
    )
