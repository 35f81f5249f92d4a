"""Entry points for the model, report, check and audit queries.

Each function takes a session and a data folder holding the feed tables,
builds its answer with the library operators and returns the DataFrame
without running it.  Parameters take the library defaults; the fact's
``loaded_at`` is pinned so that repeated runs return equal rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import audits, bars, checks, dims, fact, metrics, reports, staging
from tickmart.plans import incremental, quality, refresh
from tickmart.plans.star import StarSchema, build_star
from tickmart.session import fresh_folder, use_utc
from tickmart.sources import raw, tables

# Load instant stamped on fact rows built by these entry points.
LOADED_AT = dt.datetime(2025, 1, 1, 3, 0, 0, tzinfo=dt.timezone.utc)


def _star(spark: SparkSession, data_dir: str) -> StarSchema:
    use_utc(spark)
    return build_star(
        tables.trade_ticks(spark, data_dir),
        tables.market_snapshots(spark, data_dir),
        tables.sentiment_readings(spark, data_dir),
        loaded_at=LOADED_AT,
    )


def _stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stg_trades(tables.trade_ticks(spark, data_dir))


def _stg_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stg_markets(tables.market_snapshots(spark, data_dir))


def _stg_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stg_sentiment(tables.sentiment_readings(spark, data_dir))


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with an id and a positive price, pair upper-cased, trade second and date cut from the text."""
    return _stg_trades(spark, data_dir)


def stg_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid snapshot of each coin per ingest date, typed, with its market date."""
    return _stg_markets(spark, data_dir)


def stg_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid sentiment reading per day, typed."""
    return _stg_sentiment(spark, data_dir)


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume, trade count and VWAP per pair and day."""
    return bars.daily_ohlcv(_stg_trades(spark, data_dir))


def market_tick_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged snapshot with the daily bar of its mapped pair, if any."""
    return metrics.market_tick_join_report(
        _stg_markets(spark, data_dir), bars.daily_ohlcv(_stg_trades(spark, data_dir))
    )


def coin_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged coin-day with bar or fallback prices and the rolling mean close."""
    return _star(spark, data_dir).coin_daily_metrics


def dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coin dimension: latest symbol and name, first seen date, hashed key."""
    return dims.dim_coin(_stg_markets(spark, data_dir))


def dim_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment dimension: one row per staged day with a hashed key."""
    return dims.dim_sentiment(_stg_sentiment(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension up to the latest day that has facts."""
    return dims.fact_calendar(_stg_markets(spark, data_dir))


def daily_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each coin-day is priced from ticks or a snapshot, and where ticks are missing."""
    return metrics.daily_bar_sources(_stg_markets(spark, data_dir), _stg_trades(spark, data_dir))


def fact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact: coin-days inside the calendar with keys and nine measures."""
    return _star(spark, data_dir).fact_trades


def fact_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to its coin, date and sentiment dimensions."""
    return _star(spark, data_dir).star_view()


def latest_fact_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fact date with its row count and rows with a market cap."""
    return reports.latest_fact_day(_star(spark, data_dir).star_view())


def calendar_dropped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged coin-days outside the calendar, which the fact leaves out."""
    return fact.calendar_dropped_facts(_stg_markets(spark, data_dir))


def report_price_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close of BTC, ETH and SOL."""
    return reports.report_price_over_time(_star(spark, data_dir).star_view())


def report_sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment score and label."""
    return reports.report_sentiment_over_time(dims.dim_sentiment(_stg_sentiment(spark, data_dir)))


def report_volume_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null daily USD volume of BTC, ETH and SOL."""
    return reports.report_volume_by_coin(_star(spark, data_dir).star_view())


def report_price_vs_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC daily close beside its seven-row rolling mean."""
    return reports.report_price_vs_rolling_avg(_star(spark, data_dir).star_view())


def report_market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market caps and their shares on the latest fact day, largest first."""
    return reports.report_market_cap_share(_star(spark, data_dir).star_view())


def market_cap_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's share of the day's market cap and its rank, every snapshot day."""
    return reports.market_cap_share_by_day(_stg_markets(spark, data_dir))


def top_n_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest coins by market cap on each snapshot day."""
    return reports.top_n_market_cap(_stg_markets(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged coin-days with nulls in the declared not-null columns."""
    return checks.check_not_null(_stg_markets(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick identities (pair, trade id) staged more than once."""
    return checks.check_unique(_stg_trades(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sentiment days with a label outside the five accepted ones."""
    return checks.check_accepted_values(_stg_sentiment(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped tick days with no staged snapshot, which the metrics lose."""
    return checks.check_relationships(_stg_trades(spark, data_dir), _stg_markets(spark, data_dir))


def ohlc_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars that break price laws, one row per broken rule."""
    return checks.ohlc_sanity_check(_stg_trades(spark, data_dir))


def trade_id_cross_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids used by more than one pair."""
    return audits.trade_id_cross_symbol(_stg_trades(spark, data_dir))


def coin_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and name variants of renamed coins with their first and last dates."""
    return audits.coin_renames(_stg_markets(spark, data_dir))


def snapshot_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside a coin's snapshot span with no staged snapshot."""
    return audits.snapshot_gap_days(_stg_markets(spark, data_dir))


def sentiment_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days with no staged sentiment reading."""
    return audits.sentiment_missing_days(spark, _stg_sentiment(spark, data_dir))


def trade_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks landed more than once: copies, distinct prices, arrivals and the winning price."""
    use_utc(spark)
    return audits.trade_replay_audit(tables.trade_ticks(spark, data_dir))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick rows per pair and trade date."""
    use_utc(spark)
    return audits.partition_row_counts(tables.trade_ticks(spark, data_dir))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair-day, rows that landed more than an hour after they traded."""
    use_utc(spark)
    return audits.late_tick_report(tables.trade_ticks(spark, data_dir))


def approx_distinct_trades_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct trade ids per pair-day."""
    return audits.approx_distinct_trades_per_day(_stg_trades(spark, data_dir))


def sentiment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment days whose score changed between ingests."""
    use_utc(spark)
    return audits.sentiment_revisions(tables.sentiment_readings(spark, data_dir))


def _raw_inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (
        tables.trade_ticks(spark, data_dir),
        tables.market_snapshots(spark, data_dir),
        tables.sentiment_readings(spark, data_dir),
    )


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write every layer; returns the written fact."""
    layout = refresh.star_schema_refresh(
        spark, *_raw_inputs(spark, data_dir), fresh_folder(spark, "star"), loaded_at=LOADED_AT
    )
    return refresh.read_fact(spark, layout)


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh build, then every declared check; returns the check report."""
    layout = refresh.star_schema_refresh(
        spark, *_raw_inputs(spark, data_dir), fresh_folder(spark, "star"), loaded_at=LOADED_AT
    )
    result = quality.quality_gate(spark, refresh.models_of(spark, layout), fresh_folder(spark, "quality"))
    return result.report


# Raw rows ingested before this text form the initial build of the
# incremental refresh; the rest arrive later.
INCREMENTAL_SPLIT = "2024-10-01"


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build over the rows ingested before the split, then an
    incremental refresh with the later rows; returns the refreshed fact."""
    trades, markets_, sentiment = _raw_inputs(spark, data_dir)

    def early(df: DataFrame) -> DataFrame:
        return df.where(F.col("ingested_at") < INCREMENTAL_SPLIT)

    def late(df: DataFrame) -> DataFrame:
        return df.where(~(F.col("ingested_at") < INCREMENTAL_SPLIT) | F.col("ingested_at").isNull())

    ticks = fresh_folder(spark, "raw-trades")
    raw.append_trades(early(trades), ticks)
    layout = refresh.star_schema_refresh(
        spark, raw.read_raw_trades(spark, ticks), early(markets_), early(sentiment), fresh_folder(spark, "star"),
        loaded_at=LOADED_AT,
    )
    raw.append_trades(late(trades), ticks)
    incremental.incremental_fact_refresh(
        spark, layout, partial(raw.read_trade_days, spark, ticks), markets_, sentiment,
        late(trades), late(markets_), late(sentiment), loaded_at=LOADED_AT,
    )
    return refresh.read_fact(spark, layout)
