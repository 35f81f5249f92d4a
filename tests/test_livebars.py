"""Daily bars kept current by a stream equal one aggregation over everything that arrived."""

import glob
import os
import random

import pytest
from tickmart.session import fresh_folder
from tickmart.sources import tables
from tickmart.streaming.livebars import LiveBars

SCHEMA = "seq bigint, symbol string, trade_id bigint, price double, quantity double, trade_time_ms bigint"
DAY_MS = 86_400_000


def bars_of(store):
    return bars_of_frame(store.read())


def bars_of_frame(bars):
    return {(r.symbol, r.trade_date.toordinal() - 719163): (r.open_price, r.high_price, r.low_price, r.close_price, r.trade_count) for r in bars.collect()}


def expected_bars(ticks):
    newest = {}
    for tick in sorted(ticks):
        newest[tick[1:3]] = tick
    days = {}
    for _, symbol, trade_id, price, _, ms in newest.values():
        if price > 0:
            days.setdefault((symbol, ms // DAY_MS), []).append((ms, trade_id, price))
    return {
        key: (min(rows)[2], max(r[2] for r in rows), min(r[2] for r in rows), max(rows)[2], len(rows)) for key, rows in days.items()
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_every_split_and_order_equals_one_aggregation(spark, seed):
    rng = random.Random(seed)
    # few trades with many copies on four days, so that trades leave days, come back and lose their price
    ticks = [
        (seq, rng.choice(["AAAUSDT", "BBBUSDT"]), rng.choice([5, 6, 7, 2_000_001]), rng.choice([0.0, 1.0, 2.5, 4.0]), 1.0, rng.randrange(4 * DAY_MS))
        for seq in range(40)
    ]
    arrived = rng.sample(ticks, len(ticks))
    store = LiveBars(spark, fresh_folder(spark, "live-bars"))
    cuts = [0, *sorted(rng.sample(range(1, 40), 3)), 40]
    for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(arrived[start:end], SCHEMA)
        store.apply(batch, batch_id)
        assert bars_of(store) == expected_bars(arrived[:end])
    store.apply(batch, batch_id)
    assert bars_of(store) == expected_bars(ticks)

    small = store.compact(fresh_folder(spark, "live-bars"))
    assert bars_of(small) == expected_bars(ticks)
    late = [(99, "AAAUSDT", 5, 9.0, 1.0, 3 * DAY_MS)]
    small.apply(spark.createDataFrame(late, SCHEMA), batch_id + 1)
    assert bars_of(small) == expected_bars(ticks + late)


def test_other_days_are_not_read(spark):
    store = LiveBars(spark, fresh_folder(spark, "live-bars"))
    store.apply(spark.createDataFrame([(1, "AAAUSDT", 1, 1.0, 1.0, 0), (2, "AAAUSDT", 2, 2.0, 1.0, DAY_MS)], SCHEMA), 0)
    # made unreadable on purpose: a batch for the second day must not open the first day's files
    for path in glob.glob(f"{store.root}/ticks/dt=1970-01-01/*/*.parquet"):
        with open(path, "w") as f:
            f.write("no parquet")
    store.apply(spark.createDataFrame([(3, "AAAUSDT", 3, 5.0, 1.0, DAY_MS + 1)], SCHEMA), 1)
    assert bars_of(store) == {("AAAUSDT", 0): (1.0, 1.0, 1.0, 1.0, 1), ("AAAUSDT", 1): (2.0, 5.0, 2.0, 5.0, 2)}


def test_a_batch_without_ticks_changes_nothing(spark):
    store = LiveBars(spark, fresh_folder(spark, "live-bars"))
    store.apply(spark.createDataFrame([], SCHEMA), 0)
    assert bars_of(store) == {}
