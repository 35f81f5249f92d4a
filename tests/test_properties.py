"""Property tests on generated ticks and snapshots."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import bars, staging
from tickmart.operators.dedup import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

tick_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # trade id
        st.sampled_from(["BTCUSDT", "btcusdt", "ETHUSDT"]),
        st.one_of(st.none(), st.floats(-5, 500, allow_nan=False)),  # price, sometimes null or not positive
        st.one_of(st.just(0.0), st.floats(1e-8, 10)),  # quantity
        st.integers(0, 3),  # day offset
        st.integers(0, 5),  # second, so ties are common
    ),
    min_size=1,
    max_size=60,
)


def to_ticks(spark, rows):
    out = []
    for tid, sym, price, qty, day, sec in rows:
        text = f"2024-01-0{day + 1}T00:00:0{sec}.{tid:03d}000+00:00"
        quote = None if price is None else price * qty
        out.append((tid, sym, price, qty, quote, None, text, False, "2024-01-09T00:00:00.000000+00:00"))
    return spark.createDataFrame(out, schemas.RAW_TRADES)


@SETTINGS
@given(rows=tick_rows)
def test_bars_obey_price_laws_and_ignore_partitioning(spark, rows):
    ticks = to_ticks(spark, rows)
    a = sorted(bars.daily_ohlcv(staging.stg_trades(ticks)).collect())
    shuffled = ticks.repartition(5, F.rand(7)).orderBy(F.rand(3))
    b = sorted(bars.daily_ohlcv(staging.stg_trades(shuffled)).collect())
    assert [(r.symbol, r.trade_date, r.open_price, r.close_price, r.trade_count) for r in a] == [
        (r.symbol, r.trade_date, r.open_price, r.close_price, r.trade_count) for r in b
    ]
    for r, s in zip(a, b):
        assert r.low_price <= min(r.open_price, r.close_price) <= max(r.open_price, r.close_price) <= r.high_price
        assert math.isclose(r.volume_usd, s.volume_usd, rel_tol=1e-9, abs_tol=1e-9)
        if r.vwap is not None:
            assert r.low_price - 1e-9 * r.low_price <= r.vwap <= r.high_price + 1e-9 * r.high_price


snapshot_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["2024-01-01", "2024-01-02"]),
        st.one_of(st.none(), st.floats(0.5, 10, allow_nan=False)),
        st.sampled_from(["t1", "t2", "t3"]),  # ingest time text; ties are common
        st.integers(0, 3),  # market cap, breaks some ties
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=snapshot_rows)
def test_latest_wins_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "coin_id string, day string, price double, ingested_at string, cap int")
    got = {(r.coin_id, r.day): (r.ingested_at, r.price, r.cap)
           for r in latest_per_key(df, ["coin_id", "day"], ["ingested_at"]).collect()}

    def order(r):
        # Greatest ingest time, then the remaining columns in order; null lowest.
        return (r[3], (r[2] is not None, r[2] or 0.0), r[4])

    want = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in want or order(r) > order(want[k]):
            want[k] = r
    assert got == {k: (v[3], v[2], v[4]) for k, v in want.items()}
