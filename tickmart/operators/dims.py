"""Dimensions of the star schema: coin, date and sentiment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions import calendar_attributes, surrogate_key

# First day of the calendar dimension.
CALENDAR_START = dt.date(2024, 1, 1)
# Last day used when a job is not given one; the feeds cover 2024.
CALENDAR_END = dt.date(2024, 12, 31)


def dim_coin(stg_markets: DataFrame) -> DataFrame:
    """One row per coin: symbol and name of its latest market date, first
    seen date and the hashed key.

    A renamed coin keeps one row (with its new name), so the key stays
    unique and facts are never doubled.
    """
    latest = F.max(F.struct("market_date", "symbol", "name"))
    return (
        stg_markets.groupBy("coin_id")
        .agg(latest.alias("latest"), F.min("market_date").alias("first_seen_date"))
        .select(
            surrogate_key("coin_id").alias("coin_key"),
            "coin_id",
            F.col("latest.symbol").alias("symbol"),
            F.col("latest.name").alias("name"),
            "first_seen_date",
        )
    )


def calendar_dates(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, as ``full_date``.

    Generated from a range, so its size is fixed by the two parameters.
    """
    days = (end - start).days + 1
    return spark.range(0, max(days, 0), 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar dimension keyed by the MD5 of ``yyyy-MM-dd``."""
    return _with_attributes(calendar_dates(spark, start, end))


def fact_calendar(
    stg_markets: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The calendar dimension from ``start`` to the latest staged coin-day not
    after ``end``, which is the latest day that has facts; empty without any."""
    last = stg_markets.where(F.col("market_date") <= F.lit(end)).agg(F.max("market_date").alias("last"))
    days = F.when(F.col("last") >= F.lit(start), F.sequence(F.lit(start), F.col("last")))
    return _with_attributes(last.select(F.explode(days).alias("full_date")))


def _with_attributes(dates: DataFrame) -> DataFrame:
    attrs = calendar_attributes("full_date")
    return dates.select(
        surrogate_key("full_date").alias("date_key"),
        "full_date",
        *[c.alias(n) for n, c in attrs.items()],
    )


def dim_sentiment(stg_sentiment: DataFrame) -> DataFrame:
    """One row per staged sentiment day, keyed by the MD5 of its date.
    Labels come from the feed and are never derived from scores."""
    return stg_sentiment.select(
        surrogate_key("score_date").alias("sentiment_key"),
        "score_date",
        "score",
        "classification",
    )
