"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions import calendar_attributes, epoch_ms_to_iso, surrogate_key
from tickmart.operators import bars, dims, metrics, reports, staging
from tickmart.plans.star import build_star
from tickmart.sources import messages, raw


def tick(trade_id, time_text, price, qty, symbol="BTCUSDT", ingested="2024-01-15T01:00:00.000000+00:00"):
    return (trade_id, symbol, price, qty, None if price is None or qty is None else price * qty,
            None, time_text, False, ingested)


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRADES)


def market_row(coin, day, price, ingested, symbol="btc", name="Bitcoin", cap=1000, high=None, low=None, vol=None):
    return (coin, symbol, name, price, cap, 1, vol, high, low, None, None, None, None, None, day, ingested)


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("bitcoin", dt.date(2024, 1, 15))], "c string, d date")
    r = df.select(
        surrogate_key("c").alias("a"),
        surrogate_key("d").alias("b"),
        surrogate_key("c", "d").alias("c"),
        surrogate_key(F.lit("a"), F.lit(None).cast("string"), F.lit("b")).alias("n"),
    ).first()
    assert r.a == "cd5b1e4947e304476c788cd474fb579a"
    assert r.b == "049367183938cfff003fc2ec7f63abe9"
    assert r.c == "1ddd5317296133af1ca3d060d2e13afe"
    assert r.n == "8e4350bbfbeaae12c71013d7e16e6603"


def test_epoch_ms_to_iso_drops_zero_fraction(spark):
    df = spark.createDataFrame([(1710006400000,), (1710006400057,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_iso("ms")).collect()]
    assert got == ["2024-03-09T17:46:40+00:00", "2024-03-09T17:46:40.057000+00:00"]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2024, 12, 30),)], "d date")
    a = calendar_attributes("d")
    rows = df.select(a["day_of_week"], a["is_weekend"], a["week"], a["year"]).collect()
    assert [tuple(r) for r in rows] == [(6, True, 1, 2024), (0, True, 1, 2024), (1, False, 1, 2024)]


def test_daily_bar_ties_and_filters(spark):
    rows = [
        tick(1, "2024-01-15T00:00:01.900000+00:00", 100.0, 1.0),
        tick(2, "2024-01-15T00:00:01.950000+00:00", 101.0, 1.0),
        tick(3, "2024-01-15T12:00:00+00:00", 110.0, 2.0),
        tick(4, "2024-01-15T23:59:59+00:00", 90.0, 4.0),
        tick(5, "2024-01-15T23:59:59+00:00", 0.0, 9.0),
    ]
    b = bars.daily_ohlcv(staging.stg_trades(ticks_df(spark, rows))).first()
    assert (b.open_price, b.high_price, b.low_price, b.close_price) == (100.0, 110.0, 90.0, 90.0)
    assert b.volume_usd == pytest.approx(781.0)
    assert b.trade_count == 4
    assert b.vwap == pytest.approx(97.625)


def test_vwap_null_when_quantity_sums_to_zero(spark):
    b = bars.daily_ohlcv(staging.stg_trades(ticks_df(spark, [tick(1, "2024-01-15T00:00:01+00:00", 50.0, 0.0)]))).first()
    assert b.volume_usd == 0.0 and b.vwap is None


def test_stg_markets_filters_before_latest_wins(spark):
    rows = [
        market_row("x", "2024-01-15", 10.0, "2024-01-15T01:00:00.000000+00:00"),
        market_row("x", "2024-01-15", 11.0, "2024-01-15T02:00:00.000000+00:00"),
        market_row("x", "2024-01-15", None, "2024-01-15T03:00:00.000000+00:00"),
    ]
    s = staging.stg_markets(spark.createDataFrame(rows, schemas.RAW_MARKETS)).collect()
    assert [r.current_price_usd for r in s] == [11.0]


def test_fallback_and_rolling_mean(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 6, 7, 20)]
    rows = [market_row("coin_x", d.isoformat(), float(i + 1), f"{d}T01:00:00.000000+00:00", high=12.0, low=9.0, vol=500)
            for i, d in enumerate(days)]
    stg_m = staging.stg_markets(spark.createDataFrame(rows, schemas.RAW_MARKETS))
    no_bars = bars.daily_ohlcv(staging.stg_trades(ticks_df(spark, [])))
    m = metrics.coin_daily_metrics(stg_m, no_bars).orderBy("market_date").collect()
    assert [r.rolling_7d_avg_price for r in m] == pytest.approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5])
    first = m[0]
    assert (first.open_price, first.close_price, first.high_price, first.low_price) == (1.0, 1.0, 12.0, 9.0)
    assert (first.volume_usd, first.trade_count, first.vwap) == (500.0, 0, None)


def test_ticks_without_snapshot_vanish_from_metrics(spark):
    stg_m = staging.stg_markets(spark.createDataFrame([], schemas.RAW_MARKETS))
    b = bars.daily_ohlcv(staging.stg_trades(ticks_df(spark, [tick(1, "2024-01-15T00:00:01+00:00", 5.0, 1.0)])))
    assert metrics.coin_daily_metrics(stg_m, b).count() == 0


def test_dim_coin_keeps_one_row_for_renamed_coin(spark):
    rows = [
        market_row("c", "2024-01-01", 1.0, "2024-01-01T01:00:00.000000+00:00", symbol="old", name="Old"),
        market_row("c", "2024-01-02", 1.0, "2024-01-02T01:00:00.000000+00:00", symbol="new", name="New"),
    ]
    d = dims.dim_coin(staging.stg_markets(spark.createDataFrame(rows, schemas.RAW_MARKETS))).collect()
    assert [(r.symbol, r.name, r.first_seen_date) for r in d] == [("NEW", "New", dt.date(2024, 1, 1))]


def test_merge_keeps_new_copy_and_pairs_apart(spark):
    stored = ticks_df(spark, [tick(3, "2024-01-15T00:00:01+00:00", 1.0, 1.0),
                              tick(3, "2024-01-15T00:00:01+00:00", 7.0, 1.0, symbol="ETHUSDT")])
    new = ticks_df(spark, [tick(3, "2024-01-15T00:00:01+00:00", 2.0, 1.0, ingested="2024-01-14T00:00:00.000000+00:00")])
    out = {(r.symbol, r.price) for r in raw.trades_merge_keep_last(stored, new).collect()}
    assert out == {("BTCUSDT", 2.0), ("ETHUSDT", 7.0)}
    again = raw.trades_merge_keep_last(raw.trades_merge_keep_last(stored, new), new)
    assert {(r.symbol, r.price) for r in again.collect()} == out


def test_malformed_messages_rejected_with_reason(spark):
    # Messages made up for the test.
    base = '"s":"SOLUSDT","q":"3","T":1710063005250,"m":false'
    values = [
        "junk",
        "[1]",
        '{"p":"1.0",' + base + "}",
        '{"t":1,"p":"abc",' + base + "}",
        '{"t":1,"p":null,' + base + "}",
        '{"t":1,"p":"NaN",' + base + "}",
        '{"t":"1","p":"1.0",' + base + "}",
        '{"stream":"x","data":{"t":1,"p":"2310.25","s":"ETHUSDT","q":"0.40","T":1710063005250,"m":false,"M":true,"E":1}}',
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 15, 0, 0, 0), v) for i, v in enumerate(values)], schemas.TRADE_MESSAGES
    )
    split = {r.seq: r.reason for r in messages.trades_malformed_split(df).collect()}
    assert split == {0: "not_json", 1: "not_object", 2: "missing_field", 3: "bad_number",
                     4: "missing_field", 5: "bad_number", 6: "bad_type", 7: None}
    t = messages.trades_normalize(df).first()
    assert t.trade_id == 1 and t.quote_qty == pytest.approx(924.1, abs=1e-9)
    assert t.trade_time_utc == "2024-03-10T09:30:05.250000+00:00"


def test_market_cap_share_rounds_half_up(spark):
    star = spark.createDataFrame(
        [(dt.date(2024, 1, 15), "AAA", "First", 8765000004), (dt.date(2024, 1, 15), "BBB", "Second", 1234999996),
         (dt.date(2024, 1, 14), "AAA", "First", 1)],
        "full_date date, symbol string, name string, market_cap_usd bigint",
    )
    got = [(r.symbol, r.pct_of_total) for r in reports.report_market_cap_share(star).collect()]
    assert got == [("AAA", 87.7), ("BBB", 12.3)]


def test_star_outside_calendar_is_dropped(spark):
    rows = [market_row("c", "2023-12-30", 1.0, "2023-12-30T01:00:00.000000+00:00"),
            market_row("c", "2024-01-02", 2.0, "2024-01-02T01:00:00.000000+00:00")]
    star = build_star(ticks_df(spark, []), spark.createDataFrame(rows, schemas.RAW_MARKETS),
                      spark.createDataFrame([], schemas.RAW_SENTIMENT))
    f = star.fact_trades.collect()
    assert len(f) == 1 and f[0].rolling_7d_avg_price == pytest.approx(1.5) and f[0].sentiment_key is None


def test_group_row_number_splits_a_hot_group(spark):
    from tickmart.operators.ranking import group_row_number

    # One group holds most rows; numbering must match a plain window.
    rows = spark.range(400_000).selectExpr("if(id % 50 = 0, 'cold', 'hot') g", "int(id * 7919 % 1000) v", "lpad(id, 7, '0') k", "id extra")
    df = rows.repartition(8)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    got = group_row_number(df, "g", [F.desc("v"), F.asc("k")], "rn", partitions=6)
    from pyspark.sql import Window

    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("k"))))
    try:
        assert got.exceptAll(want).isEmpty() and got.count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_conform_converts_without_loss_or_fails(spark):
    ok = spark.createDataFrame([(1.0, "5", 3)], "market_cap_usd double, market_cap_rank string, extra int")
    row = raw.conform(ok, schemas.RAW_MARKETS).first()
    assert (row.market_cap_usd, row.market_cap_rank, row.coin_id) == (1, 5, None)
    assert raw.conform(ok, schemas.RAW_MARKETS).columns == schemas.RAW_MARKET_COLUMNS
    for bad in ([(1.5, "5", 3)], [(1e30, "5", 3)], [(1.0, "x", 3)]):
        df = spark.createDataFrame(bad, "market_cap_usd double, market_cap_rank string, extra int")
        with pytest.raises(Exception, match="without loss"):
            raw.conform(df, schemas.RAW_MARKETS).collect()
    big = spark.createDataFrame([(2**62 + 1,)], "current_price_usd bigint")
    with pytest.raises(Exception, match="without loss"):
        raw.conform(big, schemas.RAW_MARKETS).collect()


def test_numbers_must_be_sent_as_text(spark):
    # messages made up for the test
    values = ['{"t":1,"s":"A","p":"1.5","q":"2","T":5,"m":true}', '{"t":1,"s":"A","p":1.5,"q":"2","T":5,"m":true}', '{"t":1,"s":"A","p":"1.5","q":2,"T":5,"m":true}']
    df = spark.createDataFrame([(i, dt.datetime(2024, 5, 1), v) for i, v in enumerate(values)], schemas.TRADE_MESSAGES)
    assert {r.seq: r.reason for r in messages.trades_malformed_split(df).collect()} == {0: None, 1: "bad_number", 2: "bad_number"}
