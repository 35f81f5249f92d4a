"""Coin daily metrics: snapshots joined to mapped tick bars, with fallbacks
and a rolling mean close."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Trading pairs whose tick bars replace snapshot prices, and their coin ids.
DEFAULT_PAIR_MAP = {"BTCUSDT": "bitcoin", "ETHUSDT": "ethereum", "SOLUSDT": "solana"}

# Rows in the rolling mean: the current row and this many preceding rows.
ROLLING_PRECEDING_ROWS = 6

METRIC_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
    "market_date",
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


def pair_map_frame(spark: SparkSession, pair_map: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(p, c) for p, c in pair_map.items()], "pair string, coin_id string"
    )


def mapped_bars(bars: DataFrame, pair_map: Mapping[str, str] | None = None) -> DataFrame:
    """Bars of the mapped pairs, keyed by coin id and market date; other
    pairs are dropped.

    The pair filter comes first: the pair is a grouping key of the bars, so
    Spark moves it below their aggregation and other pairs' ticks are never
    sorted or shuffled.
    """
    pair_map = DEFAULT_PAIR_MAP if pair_map is None else pair_map
    mapping = pair_map_frame(bars.sparkSession, pair_map)
    bars = bars.where(F.col("symbol").isin(list(pair_map)))
    return bars.join(F.broadcast(mapping), bars["symbol"] == mapping["pair"], "inner").select(
        mapping["coin_id"],
        bars["trade_date"].alias("market_date"),
        *[bars[c] for c in bars.columns if c not in ("symbol", "trade_date")],
    )


def market_tick_join(
    stg_markets: DataFrame, bars: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Each staged snapshot with its mapped pair's bar of the same day.

    Snapshots drive the join: a bar without a snapshot that day is lost (the
    relationship check lists those).
    """
    mb = mapped_bars(bars, pair_map).withColumn("has_bar", F.lit(True))
    return stg_markets.join(mb, ["coin_id", "market_date"], "left").withColumn(
        "has_bar", F.coalesce(F.col("has_bar"), F.lit(False))
    )


def market_tick_join_report(
    stg_markets: DataFrame, bars: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """The join's key columns and the bar fields it attaches."""
    return market_tick_join(stg_markets, bars, pair_map).select(
        "coin_id",
        "market_date",
        "has_bar",
        F.col("open_price").alias("bar_open"),
        F.col("close_price").alias("bar_close"),
        F.col("volume_usd").alias("bar_volume_usd"),
        F.col("trade_count").alias("bar_trade_count"),
    )


def daily_bar_sources(
    stg_markets: DataFrame, stg_trades: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Whether each staged coin-day's prices come from ticks or from its snapshot.

    ``tick_missing`` marks the days of a coin with a trading pair on which no
    tick of that pair was staged.
    """
    pair_map = DEFAULT_PAIR_MAP if pair_map is None else pair_map
    pair_of = F.create_map(*[F.lit(x) for pair, coin in pair_map.items() for x in (coin, pair)])
    counts = stg_trades.groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("trade_count"))
    return market_tick_join(stg_markets, counts, pair_map).select(
        "coin_id",
        "market_date",
        pair_of[F.col("coin_id")].alias("tick_pair"),
        F.when(F.col("has_bar"), "ticks").otherwise("snapshot").alias("price_source"),
        F.coalesce("trade_count", F.lit(0).cast("bigint")).alias("trade_count"),
        (F.col("coin_id").isin(list(pair_map.values())) & ~F.col("has_bar")).alias("tick_missing"),
    )


def with_rolling_mean(metrics: DataFrame) -> DataFrame:
    """Mean close of the current and six preceding rows of the coin.

    Rows, not days: a missing day stretches the span.  The window runs on
    coin-day rows, so one coin's partition holds at most one row per day.
    """
    w = (
        Window.partitionBy("coin_id")
        .orderBy("market_date")
        .rowsBetween(-ROLLING_PRECEDING_ROWS, Window.currentRow)
    )
    return metrics.withColumn("rolling_7d_avg_price", F.avg("close_price").over(w))


def coin_daily_metrics(
    stg_markets: DataFrame, bars: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per staged coin-day: tick bar values where a mapped bar
    exists, snapshot values otherwise, and the rolling mean close."""
    return with_rolling_mean(metric_rows(stg_markets, bars, pair_map)).select(*METRIC_COLUMNS)


def metric_rows(
    stg_markets: DataFrame, bars: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Coin-day metrics before the rolling mean.

    Each column prefers the bar value.  Fallbacks: open and close take the
    snapshot price, high and low the 24-hour values, volume the snapshot
    volume, trade count 0; VWAP has none.
    """
    j = market_tick_join(stg_markets, bars, pair_map)
    return j.select(
        "coin_id",
        "symbol",
        "name",
        "market_date",
        F.coalesce("open_price", "current_price_usd").alias("open_price"),
        F.coalesce("high_price", "high_24h_usd").alias("high_price"),
        F.coalesce("low_price", "low_24h_usd").alias("low_price"),
        F.coalesce("close_price", "current_price_usd").alias("close_price"),
        F.coalesce("volume_usd", F.col("total_volume_usd").cast("double")).alias("volume_usd"),
        "market_cap_usd",
        F.coalesce("trade_count", F.lit(0).cast("bigint")).alias("trade_count"),
        "vwap",
    )
