"""The daily fact: one row per coin-day inside the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions import surrogate_key
from tickmart.operators.dims import CALENDAR_END, CALENDAR_START

FACT_MEASURES = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume_usd",
    "market_cap_usd",
    "trade_count",
    "vwap",
    "rolling_7d_avg_price",
]

FACT_COLUMNS = ["trade_id", "date_key", "coin_key", "sentiment_key", *FACT_MEASURES, "loaded_at"]


def _loaded_at(loaded_at: dt.datetime | None):
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def fact_trades(
    metrics: DataFrame,
    stg_sentiment: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    loaded_at: dt.datetime | None = None,
    keep_market_date: bool = False,
) -> DataFrame:
    """Coin metrics inside the calendar with surrogate keys and measures.

    The calendar lookup is an inner join with the date dimension, which
    contains exactly the days from ``start`` to ``end``; it is applied as a
    range filter on ``market_date`` so the scan can skip the rest.  The coin
    lookup needs no join either: ``coin_key`` is the MD5 of ``coin_id`` and
    every metric row's coin is in the coin dimension by construction.
    The sentiment key is the day's key when staged sentiment has that day,
    else null; nothing is carried forward.  Sentiment days are restricted
    to the calendar first, so the broadcast side holds at most one row per
    calendar day.
    """
    in_cal = metrics.where(F.col("market_date").between(F.lit(start), F.lit(end)))
    sent_days = (
        stg_sentiment.where(F.col("score_date").between(F.lit(start), F.lit(end)))
        .select(F.col("score_date").alias("market_date"))
        .distinct()
        .withColumn("has_sentiment", F.lit(True))
    )
    j = in_cal.join(F.broadcast(sent_days), ["market_date"], "left")
    cols = [
        surrogate_key("coin_id", "market_date").alias("trade_id"),
        surrogate_key("market_date").alias("date_key"),
        surrogate_key("coin_id").alias("coin_key"),
        F.when(F.col("has_sentiment"), surrogate_key("market_date")).alias("sentiment_key"),
        *FACT_MEASURES,
        _loaded_at(loaded_at).alias("loaded_at"),
    ]
    if keep_market_date:
        cols.append("market_date")
    return j.select(*cols)


def calendar_dropped_facts(
    stg_markets: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged coin-days the fact drops because they fall outside the calendar."""
    d = F.col("market_date")
    return stg_markets.where((d < F.lit(start)) | (d > F.lit(end))).select("coin_id", "market_date")
