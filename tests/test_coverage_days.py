"""The fact's calendar and the source of each coin-day's prices."""

import datetime as dt

from tickmart.operators import dims, metrics

MARKETS = "coin_id string, market_date date"


def day(n):
    return dt.date(2024, 1, n)


def test_calendar_ends_on_the_latest_day_with_facts(spark):
    rows = [("a", day(2)), ("b", day(7)), ("b", day(7)), ("a", dt.date(2025, 1, 1))]
    dates = dims.fact_calendar(spark.createDataFrame(rows, MARKETS)).orderBy("full_date").collect()
    assert [r.full_date for r in dates] == [day(n) for n in range(1, 8)]
    assert [(r.week, r.day_of_week, r.is_weekend) for r in dates[-2:]] == [(1, 6, True), (1, 0, True)]
    assert dims.fact_calendar(spark.createDataFrame([("a", dt.date(2023, 12, 31))], MARKETS)).isEmpty()
    assert dims.fact_calendar(spark.createDataFrame([], MARKETS)).isEmpty()


def test_missing_ticks_are_marked_only_for_coins_with_a_pair(spark):
    markets = spark.createDataFrame([("bitcoin", day(1)), ("bitcoin", day(2)), ("other", day(1))], MARKETS)
    ticks = spark.createDataFrame([("BTCUSDT", day(1)), ("BTCUSDT", day(1)), ("BTCUSDT", day(3))], "symbol string, trade_date date")
    found = sorted(tuple(r) for r in metrics.daily_bar_sources(markets, ticks).collect())
    assert found == [
        ("bitcoin", day(1), "BTCUSDT", "ticks", 2, False),
        ("bitcoin", day(2), "BTCUSDT", "snapshot", 0, True),
        ("other", day(1), None, "snapshot", 0, False),
    ]
