"""Risk figures of each coin from its daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coin_risk(metrics: DataFrame, market: str = "bitcoin") -> DataFrame:
    """Volatility, beta against the coin ``market`` and greatest fall of each coin.

    A day's return needs a close on that day and on the calendar day before, so
    no return spans a gap; the greatest fall does.  Closes that aren't finite and
    positive are left out.  Windows hold one coin's days; the market's returns, one
    row for each day, are joined by date.
    """
    close = F.col("close_price")
    usable = (close > 0) & ~F.isnan(close) & (close != float("inf"))
    days = Window.partitionBy("coin_id").orderBy("market_date")
    before, peak = F.lag("close_price").over(days), F.max("close_price").over(days)
    follows = F.date_diff("market_date", F.lag("market_date").over(days)) == 1
    closes = metrics.where(usable).select(
        "coin_id", "market_date", F.when(follows, close / before - 1).alias("return"), (100 * (1 - close / peak)).alias("fall"),
    )
    of_market = closes.where((F.col("coin_id") == market) & F.col("return").isNotNull()).select("market_date", F.col("return").alias("market_return"))
    shared = F.when(F.col("return").isNotNull(), F.col("market_return"))
    return closes.join(of_market, ["market_date"], "left").groupBy("coin_id").agg(
        F.count("*").alias("days"),
        F.count("return").alias("return_days"),
        F.stddev_samp("return").alias("volatility"),
        F.try_divide(F.covar_samp("return", "market_return"), F.var_samp(shared)).alias("beta"),
        F.max("fall").alias("max_drawdown_pct"),
    )
