"""Risk figures against plain Python over random closes with gaps."""

import datetime as dt
import random
import statistics

import pytest

from tickmart.operators.risk import coin_risk


def test_equals_plain_python(spark):
    rng = random.Random(3)
    closes = {
        coin: {dt.date(2024, 2, 1) + dt.timedelta(days=d): rng.uniform(1, 3) for d in range(20) if rng.random() < 0.8}
        for coin in ("bitcoin", "tron", "solana")
    }
    closes["once"] = {dt.date(2024, 2, 3): 5.0}
    closes["rising"] = {dt.date(2024, 2, 3): 5.0, dt.date(2024, 2, 4): 6.0}
    rows = [(coin, day, price) for coin, prices in closes.items() for day, price in prices.items()]
    rows += [("once", dt.date(2024, 2, 4), bad) for bad in (None, 0.0, float("nan"), float("inf"))]
    found = {r.coin_id: r for r in coin_risk(spark.createDataFrame(rows, "coin_id string, market_date date, close_price double")).collect()}
    assert set(found) == set(closes)

    one = dt.timedelta(days=1)
    returns = {coin: {d: p / prices[d - one] - 1 for d, p in prices.items() if d - one in prices} for coin, prices in closes.items()}
    for coin, prices in closes.items():
        own, market = returns[coin], returns["bitcoin"]
        shared = sorted(set(own) & set(market))
        beta = None
        if len(shared) > 1:
            pairs = [own[d] for d in shared], [market[d] for d in shared]
            beta = statistics.covariance(*pairs) / statistics.variance(pairs[1])
        fall = max(100 * (1 - later / earlier) for d, earlier in prices.items() for e, later in prices.items() if e >= d)
        r = found[coin]
        assert (r.days, r.return_days) == (len(prices), len(own))
        assert r.volatility == (pytest.approx(statistics.stdev(own.values())) if len(own) > 1 else None)
        assert r.beta == (pytest.approx(beta) if beta is not None else None)
        assert r.max_drawdown_pct == pytest.approx(fall)
