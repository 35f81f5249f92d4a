"""Loads are idempotent and streams give the same tables for any split of
the input into micro-batches."""

import datetime as dt

from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.session import fresh_folder
from tickmart.sources import raw
from tickmart.streaming import jobs


def snapshot(coin, day, price, ingested):
    return (coin, "btc", "Bitcoin", price, 1, 1, 1, None, None, None, None, None, None, None, day, ingested)


def test_market_load_skips_present_days_and_reruns_change_nothing(spark):
    table = fresh_folder(spark, "raw-markets")
    first = spark.createDataFrame(
        [snapshot("a", "2024-01-01", 1.0, "t1"), snapshot("a", "2024-01-01", 1.0, "t1")], schemas.RAW_MARKETS
    )
    audit = {r.ingested_date: r.status for r in raw.load_markets(spark, first, table).collect()}
    assert audit == {"2024-01-01": "loaded"}
    more = spark.createDataFrame(
        [snapshot("b", "2024-01-01", 2.0, "t2"), snapshot("b", "2024-01-02", 2.0, "t2"),
         snapshot("c", None, 3.0, "t3")],
        schemas.RAW_MARKETS,
    )
    audit = {r.ingested_date: (r.status, r.loaded_rows) for r in raw.load_markets(spark, more, table).collect()}
    assert audit == {"2024-01-01": ("skipped", 0), "2024-01-02": ("loaded", 1)}
    before = sorted(raw.read_raw_markets(spark, table).collect())
    raw.load_markets(spark, more, table).collect()
    assert sorted(raw.read_raw_markets(spark, table).collect()) == before
    assert len(before) == 3


def tick(trade_id, symbol, day, price=1.0):
    return (trade_id, symbol, price, 1.0, price, 0, f"{day}T00:00:01+00:00", True, f"{day}T00:00:02.000000+00:00")


def test_trade_load_skips_whole_pair_days(spark):
    table = fresh_folder(spark, "raw-trades")
    raw.load_trades(spark, spark.createDataFrame([tick(1, "BTCUSDT", "2024-01-01")], schemas.RAW_TRADES), table)
    batch = spark.createDataFrame(
        [tick(2, "btcusdt", "2024-01-01"), tick(3, "BTCUSDT", "2024-01-02"), tick(4, None, "2024-01-02")],
        schemas.RAW_TRADES,
    )
    raw.load_trades(spark, batch, table)
    raw.load_trades(spark, batch, table)
    ids = sorted(r.trade_id for r in raw.read_raw_trades(spark, table).collect())
    assert ids == [1, 3, 4]


def message(seq, trade_id, price, symbol="BTCUSDT", ms=1705312800000):
    # Stream messages made up for the test.
    value = (f'{{"stream":"x","data":{{"t":{trade_id},"s":"{symbol}","p":"{price}","q":"1",'
             f'"T":{ms},"m":true}}}}')
    return (seq, dt.datetime(2024, 1, 15, 0, 0, seq % 60), value)


DAY_MS = 86_400_000
# Messages made up for the test: trade 1 is replayed with a time one day later,
# and the only price of trade 2 is replaced by zero.
REPLAYS = [message(1, 1, 1.0), message(2, 2, 5.0, symbol="ETHUSDT"), message(3, 3, 2.0),
           message(4, 1, 4.0, ms=1705312800000 + DAY_MS), message(5, 2, 0.0, symbol="ETHUSDT")]


def test_replayed_batch_and_compaction_leave_the_same_rows(spark):
    from tickmart.streaming import batchlog

    schema = schemas.struct("seq bigint, symbol string, trade_id bigint, price double, quantity double, trade_time_ms bigint, dt string")
    rows = [[(1, "A", 1, 1.0, 1.0, 0, "1970-01-01"), (2, "A", 2, 1.0, 1.0, 0, "1970-01-01")], [(3, "A", 1, 2.0, 1.0, DAY_MS, "1970-01-02")]]
    log, small = fresh_folder(spark, "log"), fresh_folder(spark, "log")
    for batch_id in (0, 1, 1, 0):
        batchlog.append_batch(spark.createDataFrame(rows[batch_id], schema), batch_id, log, schema, jobs.TICK_KEYS, ["dt"])
    kept = sorted(batchlog.read_latest(spark, log, schema, jobs.TICK_KEYS).collect())
    assert [r.seq for r in kept] == [2, 3]
    assert spark.read.parquet(log).count() == 3
    batchlog.compact(spark, log, small, schema, jobs.TICK_KEYS, ["dt"])
    assert sorted(batchlog.read_latest(spark, small, schema, jobs.TICK_KEYS).collect()) == kept
    assert spark.read.parquet(small).count() == 2


def test_quality_gate_reports_every_declared_check(spark):
    from tickmart.plans import quality, refresh

    assert quality.declared_check_count() == 52
    rows = [snapshot("a", "2024-01-01", 1.0, "t1"), snapshot("a", "2024-01-02", 1.0, "t1")]
    markets = spark.createDataFrame(rows, schemas.RAW_MARKETS).withColumn(
        "market_cap_usd", F.when(F.col("ingested_date") == "2024-01-02", None).otherwise(F.col("market_cap_usd"))
    )
    # A label outside the five the index publishes, made up for the test.
    sentiment = spark.createDataFrame(
        [("2024-01-01", 50, "Greedy", "2024-01-01T00:00:00+00:00", "x")], schemas.RAW_SENTIMENT
    )
    ticks = spark.createDataFrame([tick(1, "BTCUSDT", "2024-01-01")], schemas.RAW_TRADES)
    layout = refresh.star_schema_refresh(spark, ticks, markets, sentiment, fresh_folder(spark, "star"))
    result = quality.quality_gate(spark, refresh.models_of(spark, layout), fresh_folder(spark, "quality"))
    report = {(r.model, r.column_name, r.check_name): r.failures for r in result.report.collect()}
    assert len(report) == 52
    assert not result.passed
    assert report[("stg_markets", "market_cap_usd", "not_null")] == 1
    assert report[("stg_sentiment", "classification", "accepted_values")] == 1
    assert report[("fact_trades", "coin_key", "relationships")] == 0


def test_incremental_refresh_rewrites_only_affected_months(spark, data_root):
    import glob
    import os as _os

    from tickmart.plans import incremental, model_jobs, refresh
    from tickmart.sources import tables

    data_dir = _os.path.join(data_root, "sf0.01")
    trades = tables.trade_ticks(spark, data_dir)
    markets = tables.market_snapshots(spark, data_dir)
    sentiment = tables.sentiment_readings(spark, data_dir)
    split = "2024-10-01"

    def early(df):
        return df.where(F.col("ingested_at") < split)

    def late(df):
        return df.where(~(F.col("ingested_at") < split))

    ticks = fresh_folder(spark, "raw-trades")
    raw.append_trades(early(trades), ticks)
    layout = refresh.star_schema_refresh(
        spark, raw.read_raw_trades(spark, ticks), early(markets), early(sentiment), fresh_folder(spark, "star"),
        loaded_at=model_jobs.LOADED_AT,
    )
    raw.append_trades(late(trades), ticks)
    read_days = []

    def ticks_of_days(days):
        read_days.extend(days)
        return raw.read_trade_days(spark, ticks, days)

    def files(month):
        return {
            (p, _os.path.getmtime(p))
            for p in glob.glob(f"{layout.fact}/month={month}/*.parquet") + glob.glob(f"{layout.metrics}/month={month}/*.parquet")
        }

    before = {m: files(m) for m in ("2024-02", "2024-05", "2024-07")}
    days = incremental.incremental_fact_refresh(
        spark, layout, ticks_of_days, markets, sentiment, late(trades), late(markets), late(sentiment),
        loaded_at=model_jobs.LOADED_AT,
    )
    changed_months = {r.market_date.strftime("%Y-%m") for r in days.collect()}
    assert changed_months and not changed_months & set(before)
    assert {m: files(m) for m in before} == before
    full = refresh.star_schema_refresh(
        spark, trades, markets, sentiment, fresh_folder(spark, "star"), loaded_at=model_jobs.LOADED_AT
    )
    assert sorted(refresh.read_fact(spark, layout).collect()) == sorted(refresh.read_fact(spark, full).collect())
    assert {d[:7] for d in read_days} <= changed_months | {"2024-09"}
    prices = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "trade_count"]
    renewed, rebuilt = (refresh.read_bars(spark, x).select(prices) for x in (layout, full))
    assert renewed.count() == rebuilt.count() and renewed.exceptAll(rebuilt).isEmpty()


def test_write_once_landing_counts_skipped_captures_and_keeps_first(spark):
    from tickmart.plans import ingest

    t0 = dt.datetime(2024, 1, 1, 1, 0, 0)
    # Captures made up for the test: two of one day, one of another.
    caps = [(1, "2024-01-01", t0, "usd", 20, "[]"), (2, "2024-01-01", t0 + dt.timedelta(hours=1), "usd", 20, "[]"),
            (3, "2024-01-02", t0, "usd", 20, "[]")]
    folder = fresh_folder(spark, "landing-payloads")
    run = ingest.landing_write_once(spark, spark.createDataFrame(caps, schemas.MARKET_PAYLOADS), folder)
    assert run.skipped_captures == 1
    assert sorted((r.run_date, r.payload_id) for r in run.landed.collect()) == [("2024-01-01", 1), ("2024-01-02", 3)]
    later = [(4, "2024-01-01", t0 - dt.timedelta(hours=5), "usd", 20, "[]")]
    again = ingest.landing_write_once(spark, spark.createDataFrame(later, schemas.MARKET_PAYLOADS), folder)
    assert again.skipped_captures == 1
    assert sorted((r.run_date, r.payload_id) for r in again.landed.collect()) == [("2024-01-01", 1), ("2024-01-02", 3)]


def test_rebuild_counts_rows_without_trade_id(spark):
    rows = [tick(1, "BTCUSDT", "2024-01-01"), tick(1, " btcusdt", "2024-01-01", 2.0), tick(None, "BTCUSDT", "2024-01-01")]
    table = fresh_folder(spark, "rebuilt")
    dropped = raw.raw_trades_rebuild(spark, spark.createDataFrame(rows, schemas.RAW_TRADES), table)
    assert dropped == 1
    assert [(r.symbol, r.trade_id, r.price) for r in raw.read_raw_trades(spark, table).collect()] == [("BTCUSDT", 1, 2.0)]


def test_full_rebuild_replaces_every_table(spark, data_root):
    import datetime as dt

    from tickmart.plans import refresh
    from tickmart.session import fresh_folder
    from tickmart.sources import tables

    folder = f"{data_root}/sf0.001"
    ticks, coins, mood = (f(spark, folder) for f in (tables.trade_ticks, tables.market_snapshots, tables.sentiment_readings))
    root, stamp = fresh_folder(spark, "star"), dt.datetime(2025, 1, 1)
    refresh.star_schema_refresh(spark, ticks, coins, mood, root, loaded_at=stamp)
    again = refresh.star_schema_refresh(spark, ticks.limit(0), coins, mood, root, end=dt.date(2024, 6, 30), loaded_at=stamp)
    fresh = refresh.star_schema_refresh(spark, ticks.limit(0), coins, mood, fresh_folder(spark, "star"), end=dt.date(2024, 6, 30), loaded_at=stamp)
    assert refresh.read_bars(spark, again).isEmpty()
    assert sorted(refresh.read_fact(spark, again).collect(), key=str) == sorted(refresh.read_fact(spark, fresh).collect(), key=str)
