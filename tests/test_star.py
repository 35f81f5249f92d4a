"""Every model and report on one small star whose values are worked out by hand.

Bitcoin has a trading pair with ticks on the first and third day only;
tron has no pair.  The mood index has a reading for the first day only.
"""

import datetime as dt

import pytest

from tickmart import schemas
from tickmart.plans import model_jobs, operator_jobs
from tickmart.session import fresh_folder

D1, D2, D3 = (dt.date(2024, 5, day) for day in (1, 2, 3))


def tick(trade_id, day, clock, price, quantity, symbol="BTCUSDT"):
    return (trade_id, symbol, price, quantity, price * quantity, None, f"{day}T{clock}+00:00", True, f"{day}T23:59:59.000000+00:00")


def snapshot(coin, symbol, day, price, cap, volume, high, low, captured="09"):
    return (coin, symbol, coin.title(), price, cap, 1, volume, high, low, None, None, None, None, None, str(day), f"{day}T{captured}:00:00.000000+00:00")


TICKS = [
    tick(7, D1, "08:00:00", 110.0, 1.0), tick(5, D1, "06:00:00", 100.0, 3.0), tick(9, D1, "10:00:00", 104.0, 4.0),
    tick(11, D3, "12:00:00", 130.0, 2.0), tick(5, D1, "06:00:00", 7.0, 1.0, "TRXUSDT"),
]
SNAPSHOTS = [
    snapshot("bitcoin", "btc", D1, 90.0, 600, 5000, 95.0, 85.0), snapshot("bitcoin", "btc", D1, 91.0, 601, 5001, 96.0, 86.0, "11"),
    snapshot("bitcoin", "btc", D2, 120.0, 700, 6000, 125.0, 115.0), snapshot("bitcoin", "btc", D3, 99.0, 625, 7000, 99.5, 98.5),
    snapshot("tron", "trx", D1, 7.5, 300, None, None, 7.0), snapshot("tron", "trx", D3, 8.0, 375, 40, 9.0, 7.0),
]
MOODS = [(str(D1), 61, "Greed", f"{D1}T00:00:00+00:00", f"{D1}T10:00:00.000000+00:00")]


@pytest.fixture(scope="module")
def star(spark):
    """Runs a job on the small tables and returns the named columns of its rows, sorted."""
    folder = fresh_folder(spark, "small-star")
    for name, rows, schema in (
        ("trade_ticks", TICKS, schemas.RAW_TRADES), ("market_snapshots", SNAPSHOTS, schemas.RAW_MARKETS), ("sentiment_readings", MOODS, schemas.RAW_SENTIMENT),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return lambda job, *columns: sorted(map(tuple, job(spark, folder).select(*columns or "*").collect()), key=str)


# close, and the mean of the closes so far, of each coin-day
BITCOIN = [(D1, 104.0, 104.0), (D2, 120.0, 112.0), (D3, 130.0, 118.0)]
TRON = [(D1, 7.5, 7.5), (D3, 8.0, 7.75)]
PRICES = ["open_price", "high_price", "low_price", "close_price", "volume_usd", "trade_count", "vwap"]
PRICED = [
    ("bitcoin", D1, 100.0, 110.0, 100.0, 104.0, 826.0, 3, 103.25),
    ("bitcoin", D2, 120.0, 125.0, 115.0, 120.0, 6000.0, 0, None),
    ("bitcoin", D3, 130.0, 130.0, 130.0, 130.0, 260.0, 1, 130.0),
    ("tron", D1, 7.5, None, 7.0, 7.5, None, 0, None),
    ("tron", D3, 8.0, 9.0, 7.0, 8.0, 40.0, 0, None),
]


def test_tick_prices_replace_snapshot_prices(star):
    assert star(operator_jobs.price_fallback, "coin_id", "market_date", *PRICES) == PRICED
    assert star(model_jobs.coin_daily_metrics, "coin_id", "market_date", *PRICES) == PRICED
    assert star(model_jobs.fact_star_view, "coin_id", "full_date", *PRICES) == PRICED


def test_bars_attach_to_mapped_coins(star):
    assert star(operator_jobs.pair_to_coin, "coin_id", "market_date", "close_price") == [("bitcoin", D1, 104.0), ("bitcoin", D3, 130.0)]
    assert star(model_jobs.market_tick_join, "coin_id", "market_date", "has_bar", "bar_open", "bar_close", "bar_volume_usd", "bar_trade_count") == [
        ("bitcoin", D1, True, 100.0, 104.0, 826.0, 3), ("bitcoin", D2, False, None, None, None, None), ("bitcoin", D3, True, 130.0, 130.0, 260.0, 1),
        ("tron", D1, False, None, None, None, None), ("tron", D3, False, None, None, None, None),
    ]
    assert star(operator_jobs.first_last_tick) == [("BTCUSDT", D1, 5, 100.0, 9, 104.0), ("BTCUSDT", D3, 11, 130.0, 11, 130.0), ("TRXUSDT", D1, 5, 7.0, 5, 7.0)]
    assert star(model_jobs.ohlc_sanity_check) == []


def test_facts_find_their_dimensions(star):
    days = [("bitcoin", D1), ("bitcoin", D2), ("bitcoin", D3), ("tron", D1), ("tron", D3)]
    assert star(operator_jobs.fact_dim_join, "coin_id", "full_date") == days
    assert star(operator_jobs.fact_sentiment_join, "score_date", "score", "classification") == [(None, None, None)] * 3 + [(D1, 61, "Greed")] * 2
    assert star(operator_jobs.star_join, "symbol", "full_date", "close_price") == sorted([("BTC", d, p) for d, p, _ in BITCOIN] + [("TRX", d, p) for d, p, _ in TRON], key=str)
    assert star(operator_jobs.latest_day_filter, "coin_id", "full_date", "market_cap_usd") == [("bitcoin", D3, 625), ("tron", D3, 375)]
    assert star(model_jobs.latest_fact_day) == [(D3, 2, 2)]


def test_reports(star):
    assert star(model_jobs.report_price_over_time) == [(d, "BTC", p) for d, p, _ in BITCOIN]
    assert star(model_jobs.report_volume_by_coin) == [(D1, "BTC", 826.0), (D2, "BTC", 6000.0), (D3, "BTC", 260.0)]
    assert star(model_jobs.report_price_vs_rolling_avg) == BITCOIN
    assert star(model_jobs.report_market_cap_share, "symbol", "market_cap_usd", "pct_of_total") == [("BTC", 625, 62.5), ("TRX", 375, 37.5)]


def test_written_marts_hold_every_row(star):
    assert dict(star(operator_jobs.marts_refresh)) == {
        "daily_ohlcv": 3, "coin_daily_metrics": 5, "dim_coin": 2, "dim_date": 366, "dim_sentiment": 1, "fact_trades": 5,
    }
