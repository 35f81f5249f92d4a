"""Incremental refresh of the daily fact after new raw rows arrive.

Instead of rebuilding everything, the refresh:

1. recomputes the daily bars of the days that new ticks touch, from those
   days' raw ticks alone, and replaces them in their months;
2. recomputes the metric rows of the touched coin-days (new snapshots by coin
   and ingest date, new ticks of mapped pairs by coin and trade date) from
   their snapshots and the stored bars;
3. recomputes the rolling mean for the touched coins over their stored
   metric rows (one row per coin-day, so each coin's window is small) and
   keeps the rows whose values changed, including the following rows a
   changed close reaches;
4. rewrites only the metric and fact partitions (months) holding a changed
   row or a touched sentiment day, and rebuilds the two small dimensions.

Ticks, by far the largest table, are read for touched days only.  The result
equals a full rebuild over all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import bars as bars_ops
from tickmart.operators import dims, fact, metrics, staging
from tickmart.plans.refresh import (
    Layout,
    dim_coin_from_metrics,
    month_of,
    read_bars,
    read_metrics,
    write_by_month,
)
from tickmart.session import work_root
from tickmart.sources.storage import touched as touched_values


def _same(a: str, b: str, cols: list[str]) -> Column:
    """Null-safe equality of every column between two aliased frames."""
    cond = None
    for c in cols:
        e = F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def _months(df: DataFrame, column: str) -> list[str | None]:
    """The distinct months of a date column."""
    return [month for (month,) in touched_values(df.select(month_of(column).alias("month")), ["month"])]


def refresh_bars(
    spark: SparkSession, layout: Layout, ticks_of_days: Callable[[Sequence[str | None]], DataFrame], new_trades: DataFrame
) -> DataFrame:
    """Renew the stored bars of every pair-day that ``new_trades`` touch; returns these pair-days.

    Trade times are ISO text, so the first ten characters name a tick's day.
    """
    pair_days = staging.stg_trades(new_trades).select("symbol", "trade_date").distinct().checkpoint(eager=True)
    days = [day for (day,) in touched_values(new_trades.select(F.substring("trade_time_utc", 1, 10).alias("day")), ["day"])]
    months = _months(pair_days, "trade_date")

    def of_pair_days(df: DataFrame, how: str) -> DataFrame:
        return df.alias("x").join(pair_days.alias("y"), _same("x", "y", ["symbol", "trade_date"]), how)

    fresh = bars_ops.daily_ohlcv(of_pair_days(staging.stg_trades(ticks_of_days(days)), "left_semi"))
    renewed = of_pair_days(read_bars(spark, layout, months), "left_anti").unionByName(fresh)
    write_by_month(renewed.checkpoint(eager=True), layout.bars, "trade_date")
    return pair_days


def incremental_fact_refresh(
    spark: SparkSession,
    layout: Layout,
    ticks_of_days: Callable[[Sequence[str | None]], DataFrame],
    all_markets: DataFrame,
    all_sentiment: DataFrame,
    new_trades: DataFrame,
    new_markets: DataFrame,
    new_sentiment: DataFrame,
    start: dt.date = dims.CALENDAR_START,
    end: dt.date = dims.CALENDAR_END,
    loaded_at: dt.datetime | None = None,
    pair_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply new raw rows to a written build.

    The new rows are already part of ``all_markets``, ``all_sentiment`` and of
    what ``ticks_of_days`` reads, the raw ticks of given days (see
    :func:`tickmart.sources.raw.read_trade_days`).
    Returns the market days that changed; their months were rewritten.
    """
    work_root(spark)
    pair_map = metrics.DEFAULT_PAIR_MAP if pair_map is None else pair_map
    mapping = metrics.pair_map_frame(spark, pair_map)

    # 1. Bars of the touched pair-days.
    new_tick_days = refresh_bars(spark, layout, ticks_of_days, new_trades)

    # 2. Metric rows of the touched coin-days.
    new_snap = staging.stg_markets(new_markets).select("coin_id", "market_date")
    tick_coin_days = new_tick_days.join(F.broadcast(mapping), new_tick_days["symbol"] == mapping["pair"]).select(
        "coin_id", F.col("trade_date").alias("market_date")
    )
    touched = new_snap.unionByName(tick_coin_days).distinct().checkpoint(eager=True)
    touched_sent_days = staging.stg_sentiment(new_sentiment).select(F.col("score_date").alias("market_date"))
    markets_keyed = all_markets.withColumn("market_date", F.col("ingested_date").try_cast("date"))
    stg_m = staging.stg_markets(
        markets_keyed.join(touched, ["coin_id", "market_date"], "left_semi").drop("market_date")
    )
    bars = read_bars(spark, layout, _months(touched, "market_date"))
    fresh_rows = metrics.metric_rows(stg_m, bars, pair_map)

    # 3. Rolling means of the touched coins over stored and fresh rows.
    stored = read_metrics(spark, layout)
    coins = fresh_rows.select("coin_id").distinct()
    kept = stored.join(coins, ["coin_id"], "left_semi").join(
        fresh_rows.select("coin_id", "market_date"), ["coin_id", "market_date"], "left_anti"
    )
    recomputed = metrics.with_rolling_mean(
        kept.drop("rolling_7d_avg_price").unionByName(fresh_rows)
    ).select(*metrics.METRIC_COLUMNS).checkpoint(eager=True)
    old = stored.join(coins, ["coin_id"], "left_semi")
    changed = recomputed.alias("r").join(old.alias("o"), _same("r", "o", metrics.METRIC_COLUMNS), "left_anti")
    days = (
        changed.select("market_date").unionByName(touched_sent_days).distinct().checkpoint(eager=True)
    )

    # 4. Rewrite the months holding a changed row or a touched sentiment day.
    months = _months(days, "market_date")
    if not months:
        return days
    in_months = read_metrics(spark, layout, months)
    new_metrics = (
        in_months.join(coins, ["coin_id"], "left_anti")
        .unionByName(recomputed.where(month_of("market_date").isin(months)))
        .checkpoint(eager=True)
    )
    write_by_month(new_metrics, layout.metrics, "market_date")
    stg_s_months = staging.stg_sentiment(
        all_sentiment.where(F.substring("score_date", 1, 7).isin(months))
    )
    write_by_month(
        fact.fact_trades(new_metrics, stg_s_months, start, end, loaded_at, keep_market_date=True),
        layout.fact,
        "market_date",
    )

    # Small dimensions are rebuilt whole.
    dim_coin_from_metrics(read_metrics(spark, layout)).checkpoint(eager=True).write.mode("overwrite").parquet(
        layout.mart("dim_coin")
    )
    dims.dim_sentiment(staging.stg_sentiment(all_sentiment)).write.mode("overwrite").parquet(
        layout.mart("dim_sentiment")
    )
    return days
