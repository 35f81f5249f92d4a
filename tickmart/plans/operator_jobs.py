"""Entry points that run single building blocks of the pipeline over the
feed tables: useful for checking one step in isolation on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions import calendar_attributes, epoch_ms_to_iso, iso_to_date, iso_to_second, surrogate_key
from tickmart.operators import metrics, reports
from tickmart.operators.dedup import latest_per_key
from tickmart.plans import model_jobs, refresh
from tickmart.session import fresh_folder, use_utc
from tickmart.sources import raw, tables


def raw_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed snapshot and sentiment days into empty raw tables and
    report each day's decision."""
    use_utc(spark)
    m = raw.load_markets(spark, tables.market_snapshots(spark, data_dir), fresh_folder(spark, "raw-markets"))
    s = raw.load_sentiment(spark, tables.sentiment_readings(spark, data_dir), fresh_folder(spark, "raw-sentiment"))
    return m.select(F.lit("markets").alias("source"), F.col("ingested_date").alias("dt"), "status",
                    "landed_rows", "loaded_rows").unionByName(
        s.select(F.lit("sentiment").alias("source"), F.col("score_date").alias("dt"), "status",
                 "landed_rows", "loaded_rows"))


def raw_load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed tick pair-days into an empty raw tick table and report
    each pair-day's decision."""
    use_utc(spark)
    audit = raw.load_trades(spark, tables.trade_ticks(spark, data_dir), fresh_folder(spark, "raw-trades"))
    return audit.select(F.col("load_symbol").alias("symbol"), F.col("load_dt").alias("dt"), "status",
                        "landed_rows", "loaded_rows")


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write every layer, then count the rows of each written
    intermediate table and mart."""
    layout = refresh.star_schema_refresh(
        spark, *model_jobs._raw_inputs(spark, data_dir), fresh_folder(spark, "star"), loaded_at=model_jobs.LOADED_AT
    )
    models = refresh.models_of(spark, layout)
    written = ["daily_ohlcv", "coin_daily_metrics", "dim_coin", "dim_date", "dim_sentiment", "fact_trades"]
    out = None
    for name in written:
        c = models[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def pair_to_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of the mapped pairs, keyed by coin id and market date."""
    return metrics.mapped_bars(model_jobs.daily_ohlcv(spark, data_dir))


def price_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-day prices with bar values where a mapped bar exists and
    snapshot fallbacks otherwise, before the rolling mean."""
    stg_m = model_jobs.stg_markets(spark, data_dir)
    return metrics.metric_rows(stg_m, model_jobs.daily_ohlcv(spark, data_dir))


def fact_dim_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the coin and date their keys point to (inner joins)."""
    s = model_jobs._star(spark, data_dir)
    f = s.fact_trades.alias("f")
    return (
        f.join(s.dim_coin.alias("c"), F.col("f.coin_key") == F.col("c.coin_key"))
        .join(F.broadcast(s.dim_date.alias("d")), F.col("f.date_key") == F.col("d.date_key"))
        .select("f.trade_id", "c.coin_id", "d.full_date")
    )


def fact_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the sentiment of their exact day, null when missing."""
    s = model_jobs._star(spark, data_dir)
    f = s.fact_trades.alias("f")
    return f.join(s.dim_sentiment.alias("s"), F.col("f.sentiment_key") == F.col("s.sentiment_key"), "left").select(
        "f.trade_id", "f.sentiment_key", "s.score_date", "s.score", "s.classification"
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to its date and coin dimensions: the base of the
    reports."""
    return model_jobs.fact_star_view(spark, data_dir).select(
        "trade_id", "full_date", "symbol", "close_price", "volume_usd", "market_cap_usd"
    )


def latest_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the latest date that has any fact (one date for all
    coins)."""
    star = model_jobs.fact_star_view(spark, data_dir)
    latest = star.agg(F.max("full_date").alias("full_date"))
    return star.join(F.broadcast(latest), ["full_date"]).select("trade_id", "full_date", "coin_id", "market_cap_usd")


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted price per pair-day; null when quantities sum to 0."""
    return model_jobs.daily_ohlcv(spark, data_dir).select("symbol", "trade_date", "vwap")


def latest_capture_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning capture per coin and ingest date among valid snapshot
    rows: its greatest ``ingested_at`` text."""
    use_utc(spark)
    valid = tables.market_snapshots(spark, data_dir).where(
        F.col("coin_id").isNotNull() & F.col("current_price_usd").isNotNull() & F.col("ingested_date").isNotNull()
    )
    return latest_per_key(valid, ["coin_id", "ingested_date"], ["ingested_at"]).select(
        "coin_id", "ingested_date", "ingested_at"
    )


def first_last_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last staged tick of each pair-day by (second, id, price)."""
    stg = model_jobs.stg_trades(spark, data_dir)
    key = F.struct("trade_time_utc", "trade_id", "price")
    return stg.groupBy("symbol", "trade_date").agg(
        F.min(key)["trade_id"].alias("first_trade_id"),
        F.min(key)["price"].alias("open_price"),
        F.max(key)["trade_id"].alias("last_trade_id"),
        F.max(key)["price"].alias("close_price"),
    )


def rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and seven-row rolling mean close per coin-day."""
    return model_jobs.coin_daily_metrics(spark, data_dir).select(
        "coin_id", "market_date", "close_price", "rolling_7d_avg_price"
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin-day's percentage of its day's total market cap."""
    rows = model_jobs.stg_markets(spark, data_dir).where("market_cap_usd is not null")
    totals = rows.groupBy("market_date").agg(F.sum("market_cap_usd").alias("total_cap"))
    share = reports.share_pct(F.col("market_cap_usd"), F.col("total_cap")).alias("pct_of_day")
    return rows.join(F.broadcast(totals), "market_date").select("market_date", "coin_id", share)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date from the first to the last staged snapshot date."""
    stg = model_jobs.stg_markets(spark, data_dir)
    span = stg.agg(F.min("market_date").alias("a"), F.max("market_date").alias("b"))
    return span.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("full_date"))


def calendar_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every staged snapshot date."""
    d = model_jobs.stg_markets(spark, data_dir).select(F.col("market_date").alias("full_date")).distinct()
    attrs = calendar_attributes("full_date")
    return d.where(F.col("full_date").isNotNull()).select("full_date", *[c.alias(n) for n, c in attrs.items()])


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact, date and coin keys of every staged coin-day."""
    stg = model_jobs.stg_markets(spark, data_dir)
    return stg.select(
        "coin_id",
        "market_date",
        surrogate_key("coin_id", "market_date").alias("trade_id"),
        surrogate_key("market_date").alias("date_key"),
        surrogate_key("coin_id").alias("coin_key"),
    )


def epoch_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO text of every landed tick's epoch-millisecond time."""
    use_utc(spark)
    t = tables.trade_ticks(spark, data_dir)
    return t.select("trade_id", "symbol", "trade_time_ms", epoch_ms_to_iso("trade_time_ms").alias("iso_text"))


def iso_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade second and trade date cut from every landed tick's ISO text."""
    use_utc(spark)
    t = tables.trade_ticks(spark, data_dir)
    return t.select(
        "trade_id", "symbol", "trade_time_utc",
        iso_to_second("trade_time_utc").alias("trade_second"),
        iso_to_date("trade_time_utc").alias("trade_date"),
    )
