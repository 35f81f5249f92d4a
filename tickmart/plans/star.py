"""The star schema as one lazy plan: staging -> bars -> metrics -> marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickmart.operators import bars as bars_ops
from tickmart.operators import dims, fact, metrics, reports, staging


@dataclass
class StarSchema:
    """Every model of one build, as DataFrames."""

    stg_trades: DataFrame
    stg_markets: DataFrame
    stg_sentiment: DataFrame
    daily_ohlcv: DataFrame
    coin_daily_metrics: DataFrame
    dim_coin: DataFrame
    dim_date: DataFrame
    dim_sentiment: DataFrame
    fact_trades: DataFrame

    def star_view(self) -> DataFrame:
        return reports.fact_star_view(self.fact_trades, self.dim_coin, self.dim_date, self.dim_sentiment)

    def models(self) -> dict[str, DataFrame]:
        return {
            "stg_trades": self.stg_trades,
            "stg_markets": self.stg_markets,
            "stg_sentiment": self.stg_sentiment,
            "daily_ohlcv": self.daily_ohlcv,
            "coin_daily_metrics": self.coin_daily_metrics,
            "dim_coin": self.dim_coin,
            "dim_date": self.dim_date,
            "dim_sentiment": self.dim_sentiment,
            "fact_trades": self.fact_trades,
        }


def build_star(
    raw_trades: DataFrame,
    raw_markets: DataFrame,
    raw_sentiment: DataFrame,
    start: dt.date = dims.CALENDAR_START,
    end: dt.date = dims.CALENDAR_END,
    loaded_at: dt.datetime | None = None,
    pair_map: Mapping[str, str] | None = None,
) -> StarSchema:
    """Compose every model from the three raw tables; nothing runs yet."""
    spark = raw_trades.sparkSession
    stg_t = staging.stg_trades(raw_trades)
    stg_m = staging.stg_markets(raw_markets)
    stg_s = staging.stg_sentiment(raw_sentiment)
    bars = bars_ops.daily_ohlcv(stg_t)
    m = metrics.coin_daily_metrics(stg_m, bars, pair_map)
    return StarSchema(
        stg_trades=stg_t,
        stg_markets=stg_m,
        stg_sentiment=stg_s,
        daily_ohlcv=bars,
        coin_daily_metrics=m,
        dim_coin=dims.dim_coin(stg_m),
        dim_date=dims.dim_date(spark, start, end),
        dim_sentiment=dims.dim_sentiment(stg_s),
        fact_trades=fact.fact_trades(m, stg_s, start, end, loaded_at),
    )
