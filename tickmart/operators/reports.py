"""Dashboard reports over the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.fact import FACT_MEASURES
from tickmart.operators.ranking import group_row_number

# Tickers shown by the price and volume reports.
DEFAULT_REPORT_SYMBOLS = ("BTC", "ETH", "SOL")
# Ticker of the price-versus-rolling-mean report.
DEFAULT_ROLLING_SYMBOL = "BTC"


def fact_star_view(
    fact: DataFrame, dim_coin: DataFrame, dim_date: DataFrame, dim_sentiment: DataFrame
) -> DataFrame:
    """The fact joined back to its coin and date dimensions (inner) and to
    the sentiment dimension (left), one wide row per fact row.

    The date dimension is broadcast: its size is fixed by the calendar
    parameters.  The coin and sentiment sides are left to adaptive execution,
    which broadcasts them only after measuring their size.
    """
    f = fact.alias("f")
    return (
        f.join(dim_coin.alias("c"), F.col("f.coin_key") == F.col("c.coin_key"), "inner")
        .join(F.broadcast(dim_date.alias("d")), F.col("f.date_key") == F.col("d.date_key"), "inner")
        .join(dim_sentiment.alias("s"), F.col("f.sentiment_key") == F.col("s.sentiment_key"), "left")
        .select(
            F.col("f.trade_id").alias("trade_id"),
            F.col("d.full_date").alias("full_date"),
            F.col("c.coin_id").alias("coin_id"),
            F.col("c.symbol").alias("symbol"),
            F.col("c.name").alias("name"),
            *[F.col(f"f.{m}").alias(m) for m in FACT_MEASURES],
            F.col("s.score").alias("score"),
            F.col("s.classification").alias("classification"),
        )
    )


def report_price_over_time(star: DataFrame, symbols: Sequence[str] = DEFAULT_REPORT_SYMBOLS) -> DataFrame:
    """Daily close of the chosen tickers, by date then symbol."""
    return (
        star.where(F.col("symbol").isin(list(symbols)))
        .select("full_date", "symbol", "close_price")
        .orderBy("full_date", "symbol")
    )


def report_sentiment_over_time(dim_sentiment: DataFrame) -> DataFrame:
    """Daily score and label, by date."""
    return dim_sentiment.select("score_date", "score", "classification").orderBy("score_date")


def report_volume_by_coin(star: DataFrame, symbols: Sequence[str] = DEFAULT_REPORT_SYMBOLS) -> DataFrame:
    """Non-null daily USD volume of the chosen tickers, by date then symbol."""
    return (
        star.where(F.col("symbol").isin(list(symbols)) & F.col("volume_usd").isNotNull())
        .select("full_date", "symbol", "volume_usd")
        .orderBy("full_date", "symbol")
    )


def report_price_vs_rolling_avg(star: DataFrame, symbol: str = DEFAULT_ROLLING_SYMBOL) -> DataFrame:
    """One ticker's daily close beside its non-null rolling mean, by date."""
    return (
        star.where((F.col("symbol") == symbol) & F.col("rolling_7d_avg_price").isNotNull())
        .select("full_date", "close_price", F.col("rolling_7d_avg_price").alias("rolling_avg_7d"))
        .orderBy("full_date")
    )


def share_pct(part, total, digits: int = 1):
    """``100 * part / total`` rounded half up, as double; null for a total of 0.

    Rounds once, by adding half a unit before a whole-number division.
    """
    scale = 10**digits
    whole = F.nullif(total.cast("decimal(27,0)"), F.lit(0))
    halves = part.cast("decimal(27,0)") * F.lit(200 * scale).cast("decimal(9,0)") + whole
    return F.call_function("div", halves, whole * F.lit(2).cast("decimal(1,0)")).cast("double") / scale


def latest_fact_day(star: DataFrame) -> DataFrame:
    """The latest date with any fact row, its row count and rows with a cap.

    Per-date counts are aggregated first (one row per day), then the latest
    day is taken with a global ``max_by``; the result always has one row.
    """
    per_day = star.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("coins"), F.count("market_cap_usd").alias("coins_with_cap")
    )
    latest = F.max_by(F.struct("full_date", "coins", "coins_with_cap"), F.col("full_date"))
    return per_day.agg(latest.alias("l")).select(
        F.col("l.full_date").alias("latest_date"),
        F.coalesce(F.col("l.coins"), F.lit(0)).alias("coins"),
        F.coalesce(F.col("l.coins_with_cap"), F.lit(0)).alias("coins_with_cap"),
    )


def report_market_cap_share(star: DataFrame) -> DataFrame:
    """On the latest fact day (chosen before the null filter, across all
    coins) each non-null market cap and its share of the day's total,
    largest first.  Shares are rounded and need not add up to 100.
    """
    latest = star.agg(F.max("full_date").alias("full_date"))
    day = star.join(F.broadcast(latest), ["full_date"], "inner").where(
        F.col("market_cap_usd").isNotNull()
    )
    total = day.groupBy("full_date").agg(F.sum("market_cap_usd").alias("total_cap"))
    return (
        day.join(F.broadcast(total), ["full_date"], "inner")
        .select(
            "symbol",
            "name",
            "market_cap_usd",
            share_pct(F.col("market_cap_usd"), F.col("total_cap")).alias("pct_of_total"),
        )
        .orderBy(F.desc("market_cap_usd"))
    )


def market_cap_share_by_day(stg_markets: DataFrame) -> DataFrame:
    """Each coin's share of the tracked market cap on every snapshot day,
    with its rank on that day (largest first, ties by coin id).

    Day totals are aggregated map-side and are one row per day, so they are
    broadcast back.  The rank uses a distributed sort, so even a day holding
    most of the rows is ranked across many tasks.
    """
    rows = stg_markets.where(F.col("market_cap_usd").isNotNull()).select(
        "market_date", "coin_id", "market_cap_usd"
    )
    totals = rows.groupBy("market_date").agg(F.sum("market_cap_usd").alias("total_cap"))
    ranked = group_row_number(
        rows, "market_date", [F.desc("market_cap_usd"), F.asc("coin_id")], "day_rank"
    )
    return ranked.join(F.broadcast(totals), ["market_date"], "inner").select(
        "market_date",
        "coin_id",
        "market_cap_usd",
        share_pct(F.col("market_cap_usd"), F.col("total_cap")).alias("pct_of_day"),
        "day_rank",
    )


def top_n_market_cap(stg_markets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest coins by market cap on each snapshot day (nulls
    last, ties by coin id).

    ``row_number() <= n`` plans as a window group limit, which keeps only
    the top ``n`` per day in each task before the shuffle.
    """
    w = Window.partitionBy("market_date").orderBy(F.desc_nulls_last("market_cap_usd"), F.asc("coin_id"))
    return (
        stg_markets.select(
            "market_date", F.row_number().over(w).alias("cap_rank"), "coin_id", "symbol", "market_cap_usd"
        )
        .where(F.col("cap_rank") <= n)
        .select("market_date", F.col("cap_rank").cast("int"), "coin_id", "symbol", "market_cap_usd")
    )


def dashboard_values(
    star: DataFrame,
    dim_sentiment: DataFrame,
    symbols: Sequence[str] = DEFAULT_REPORT_SYMBOLS,
    rolling_symbol: str = DEFAULT_ROLLING_SYMBOL,
) -> DataFrame:
    """Everything that the five dashboard charts plot, one row per value.

    ``price`` and ``volume`` show the chosen tickers, ``rolling`` one ticker's
    close and mean close, ``share`` every coin's market cap on the latest fact
    day, ``sentiment`` the mood index.  Null values give no row.  One pass over
    the star finds the latest day and its total, one more gives all values.
    """
    days = star.groupBy("full_date").agg(F.sum("market_cap_usd").alias("total_cap"))
    latest = days.agg(F.max(F.struct("full_date", "total_cap")).alias("latest")).select("latest.*", F.lit(True).alias("today"))
    chosen, rolling = F.col("symbol").isin(list(symbols)), F.col("symbol") == rolling_symbol

    def value(shown: Column, chart: str, measure: str, column: Column) -> Column:
        return F.when(shown, F.struct(F.lit(chart).alias("chart"), F.lit(measure).alias("measure"), column.cast("double").alias("value")))

    values = F.array(
        value(chosen, "price", "close_price", F.col("close_price")),
        value(chosen, "volume", "volume_usd", F.col("volume_usd")),
        value(rolling, "rolling", "close_price", F.col("close_price")),
        value(rolling, "rolling", "rolling_7d_avg_price", F.col("rolling_7d_avg_price")),
        value(F.col("today"), "share", "market_cap_usd", F.col("market_cap_usd")),
        value(F.col("today"), "share", "pct_of_total", share_pct(F.col("market_cap_usd"), F.col("total_cap"))),
    )
    coins = star.join(F.broadcast(latest), "full_date", "left").select("full_date", "coin_id", "symbol", F.explode(values).alias("v")).where("v.value is not null")
    moods = dim_sentiment.where("score is not null").select(
        F.lit("sentiment").alias("chart"), F.col("score_date").alias("full_date"), F.lit("sentiment").alias("series"),
        F.lit("score").alias("measure"), F.col("classification").alias("label"), F.col("score").cast("double").alias("value"),
    )
    return coins.select("v.chart", "full_date", F.col("coin_id").alias("series"), "v.measure", F.col("symbol").alias("label"), "v.value").unionByName(moods)


def sentiment_forward_returns(bars: DataFrame, stg_sentiment: DataFrame, labels: Sequence[str]) -> DataFrame:
    """How each pair's close moved, in per cent, on the day after each market mood.

    A day counts only if the pair has a close on it and on the next calendar
    day, and the day's mood is one of ``labels``.
    """
    closes = bars.where("symbol is not null and close_price is not null and not isnan(close_price)")
    following = F.lead(F.struct("trade_date", "close_price")).over(Window.partitionBy("symbol").orderBy("trade_date"))
    moves = closes.withColumn("following", following).where("following.trade_date = date_add(trade_date, 1)").select(
        "symbol", F.col("trade_date").alias("score_date"), (100 * (F.col("following.close_price") / F.col("close_price") - 1)).alias("move")
    )
    moods = stg_sentiment.where(F.col("classification").isin(list(labels))).select("score_date", "classification")
    return moves.join(moods, "score_date").groupBy("symbol", "classification").agg(
        F.count("*").alias("days"), F.count_if(F.col("move") > 0).alias("up_days"), F.avg("move").alias("mean_return_pct"),
        F.min("move").alias("min_return_pct"), F.max("move").alias("max_return_pct"),
    )
