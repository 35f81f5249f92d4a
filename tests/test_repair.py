"""Ticks skipped by periodic loads are found and added once."""

import datetime as dt
import os

import pytest

from tickmart.session import fresh_folder
from tickmart.sources import raw, repair, tables


def loaded(rows):
    """What loads at every full quarter of an hour leave in the table, one load after another."""
    landed = sorted((r for r in rows if r.trade_id is not None and r.symbol is not None), key=lambda r: r.ingested_at)
    table, waiting = {}, list(landed)
    while waiting:
        first = dt.datetime.fromisoformat(waiting[0].ingested_at)
        run = first.replace(minute=first.minute // 15 * 15, second=0, microsecond=0) + dt.timedelta(minutes=15)
        seen = [r for r in waiting if dt.datetime.fromisoformat(r.ingested_at) < run]
        new = {}
        for r in seen:
            key = (r.symbol.strip(" ").upper(), r.trade_time_utc[:10])
            if key not in table:
                new.setdefault(key, []).append(r)
        table.update(new)
        waiting = waiting[len(seen):]
    return landed, [r for rows in table.values() for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adds_each_skipped_trade_once(spark, data_root, folder):
    ticks = tables.trade_ticks(spark, os.path.join(data_root, folder))
    landed, held = loaded(ticks.collect())

    def trade(r):
        return (r.symbol.strip(" ").upper(), r.trade_id)

    skipped = {trade(r) for r in landed} - {trade(r) for r in held}
    newest = {}
    for r in landed:
        if trade(r) in skipped:
            newest[trade(r)] = max(newest.get(trade(r), ""), r.ingested_at)

    table = fresh_folder(spark, "raw-ticks")
    raw.append_trades(repair.first_loads(ticks), table)
    assert raw.read_raw_trades(spark, table).count() == len(held)
    added = repair.repair_ticks(spark, ticks, table, fresh_folder(spark, "added")).collect()
    assert skipped and len(added) == len(skipped)
    assert {(r.symbol, r.trade_id): r.ingested_at for r in added} == newest
    assert raw.read_raw_trades(spark, table).count() == len(held) + len(added)
    assert repair.repair_ticks(spark, ticks, table, fresh_folder(spark, "added")).isEmpty()
