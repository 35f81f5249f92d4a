"""Physical-plan properties that matter at scale."""

import contextlib
import io
import os

import pytest

from tickmart.plans import model_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_staged_ticks_push_filters_and_prune_columns(spark, data_root):
    text = plan_text(model_jobs.stg_trades(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(trade_id), IsNotNull(price), GreaterThan(price,0.0)]" in text
    assert "ingested_at" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_latest_wins_combines_before_the_shuffle(spark, data_root):
    text = plan_text(model_jobs.stg_markets(spark, os.path.join(data_root, "sf0.001")))
    partial = text.index("partial_max(")
    assert partial < text.rindex("Exchange")
    assert "Window" not in text


def test_bars_combine_before_the_shuffle(spark, data_root):
    text = plan_text(model_jobs.daily_ohlcv(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_min(struct" in text and "partial_sum" in text


def test_top_n_limits_each_day_before_the_shuffle(spark, data_root):
    text = plan_text(model_jobs.top_n_market_cap(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in text


def test_dimension_lookups_are_broadcast(spark, data_root):
    text = plan_text(model_jobs.fact_trades(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
