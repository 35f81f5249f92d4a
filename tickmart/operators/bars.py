"""Daily price bars per trading pair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions import iso_instant

BAR_COLUMNS = [
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume_usd",
    "trade_count",
    "vwap",
]


def daily_bars_with_flags(stg: DataFrame) -> DataFrame:
    """Daily bars plus ``has_nan``, whether any price of the bar is NaN.

    One aggregation: open and close are the prices of the least and greatest
    ``(trade second, trade_id, price)``, which settles ticks sharing a
    second.  Every aggregate is combined map-side before the shuffle, so the
    hottest pair-day is pre-reduced in each input task.
    """
    tick = F.struct("trade_time_utc", "trade_id", "price")
    return stg.groupBy("symbol", "trade_date").agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        F.sum("quote_qty").alias("volume_usd"),
        F.count(F.lit(1)).alias("trade_count"),
        F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        F.max(F.isnan("price")).alias("has_nan"),
    )


def daily_ohlcv(stg: DataFrame) -> DataFrame:
    """Open, high, low, close, USD volume, trade count and VWAP per pair-day.

    VWAP is ``sum(price * quantity) / sum(quantity)``, null when the
    quantities sum to zero; it does not reuse ``quote_qty``.
    """
    return daily_bars_with_flags(stg).select(*BAR_COLUMNS)


#: Time of day (UTC) at which the nightly rebuild first publishes the day before.
NIGHTLY_BUILD = dt.timedelta(hours=3)


def bar_restatements(stg: DataFrame, published_after: dt.timedelta = NIGHTLY_BUILD) -> DataFrame:
    """Bars that gained ticks after they were first published, as published and as they are now.

    Takes staged ticks with ``ingested_at``.  A day's bar is published
    ``published_after`` the day's end; ticks that landed at or after that moment
    are late.  Both versions come from one aggregation, whose buffers hold the
    ticks in time and all ticks side by side.  The published columns are null
    where every tick was late.
    """
    published_at = F.col("trade_date").cast("timestamp") + F.lit(dt.timedelta(days=1) + published_after)
    late = F.coalesce(iso_instant("ingested_at") >= published_at, F.lit(False))
    tick = F.struct("trade_time_utc", "trade_id", "price")
    ticks = stg.where("symbol is not null").withColumn("late", late)

    def bar(prefix: str, in_version: Column) -> list[Column]:
        def of(column: Column) -> Column:
            return F.when(in_version, column)

        return [
            F.min(of(tick))["price"].alias(f"{prefix}_open"),
            F.max(of(F.col("price"))).alias(f"{prefix}_high"),
            F.min(of(F.col("price"))).alias(f"{prefix}_low"),
            F.max(of(tick))["price"].alias(f"{prefix}_close"),
            F.sum(of(F.col("quote_qty"))).alias(f"{prefix}_volume_usd"),
        ]

    both = ticks.groupBy("symbol", "trade_date").agg(
        F.count_if("late").alias("late_ticks"), *bar("published", ~F.col("late")), *bar("final", F.lit(True))
    )
    same = F.lit(True)
    for price in ("open", "high", "low", "close"):
        same = same & F.col(f"published_{price}").eqNullSafe(F.col(f"final_{price}"))
    return both.where("late_ticks > 0").withColumn("prices_changed", ~same)
