"""Staging: typed, filtered, latest-wins views over the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions import iso_to_date, iso_to_second
from tickmart.operators.dedup import latest_per_key


def stg_trades(raw_trades: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ticks with an id and a positive price; pair upper-cased (not trimmed);
    trade second and trade date cut from the ISO text.  ``keep`` names further
    raw columns to pass through.

    No deduplication.  ``NaN > 0`` holds in Spark, so NaN prices stay here
    and are caught by the quality checks.
    """
    return raw_trades.where(
        F.col("trade_id").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
    ).select(
        "trade_id",
        F.upper("symbol").alias("symbol"),
        "price",
        "quantity",
        "quote_qty",
        iso_to_second("trade_time_utc").alias("trade_time_utc"),
        iso_to_date("trade_time_utc").alias("trade_date"),
        "is_buyer_maker",
        *keep,
    )


_MARKET_MEASURES = [
    "current_price_usd",
    "market_cap_usd",
    "market_cap_rank",
    "total_volume_usd",
    "high_24h_usd",
    "low_24h_usd",
    "price_change_24h",
    "price_change_pct_24h",
    "circulating_supply",
    "total_supply",
]


def stg_markets(raw_markets: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Latest snapshot per coin and ingest date among rows with a coin id,
    a price and an ingest date (the filter runs before latest-wins).

    The newest row is the greatest ``ingested_at`` text, then the greatest values
    of the columns named in ``ties``.
    """
    valid = raw_markets.where(
        F.col("coin_id").isNotNull()
        & F.col("current_price_usd").isNotNull()
        & F.col("ingested_date").isNotNull()
    ).drop("last_updated")
    latest = latest_per_key(valid, ["coin_id", "ingested_date"], ["ingested_at", *ties])
    return latest.select(
        "coin_id",
        F.upper("symbol").alias("symbol"),
        "name",
        *_MARKET_MEASURES,
        F.col("ingested_date").try_cast("date").alias("market_date"),
        "ingested_at",
    )


def stg_sentiment(raw_sentiment: DataFrame) -> DataFrame:
    """Latest reading per day among rows with a date and a score.

    Labels pass through unchanged, including unknown or oddly cased ones.
    """
    valid = raw_sentiment.where(
        F.col("score_date").isNotNull() & F.col("score").isNotNull()
    ).drop("timestamp_utc")
    latest = latest_per_key(valid, ["score_date"], ["ingested_at"])
    return latest.select(
        F.col("score_date").try_cast("date").alias("score_date"),
        F.col("score").cast("int").alias("score"),
        "classification",
        "ingested_at",
    )
