"""Warehouse runs over all feeds, and recovery of missed sentiment days."""

import datetime as dt
import json
import os

import pytest

from tickmart import schemas
from tickmart.plans import ingest
from tickmart.plans.warehouse import Warehouse
from tickmart.session import fresh_folder
from tickmart.sources import raw, tables


def record(day, value, label="Fear"):
    seconds = int(dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc).timestamp())
    return {"value": str(value), "value_classification": label, "timestamp": str(seconds)}


def test_missed_days_are_recovered_from_later_histories(spark):
    # captures made up for the test; the one of 2 May failed
    bodies = [
        (1, 1, 1, {"data": [record(1, 10)]}),
        (2, 2, 2, {"data": [record(2, 99)], "metadata": {"error": "down"}}),
        (3, 3, 3, {"data": [record(3, 30), record(2, 20), record(1, 11)]}),
        (4, 4, 4, {"data": [record(4, 40), record(2, 21, "Greed"), record(2, 22), {"value": "5"}], "metadata": {"error": ""}}),
        (5, 4, 4, {"data": [record(4, 41), record(3, 31)]}),
    ]
    payloads = spark.createDataFrame(
        [(i, f"2024-05-0{day}", dt.datetime(2024, 5, captured, 6), json.dumps(body)) for i, day, captured, body in bodies], schemas.SENTIMENT_PAYLOADS
    )
    folders = fresh_folder(spark, "landing"), fresh_folder(spark, "raw")
    ingest.sentiment_ingest(spark, payloads, *folders)
    landed = {r.score_date: tuple(r) for r in raw.read_raw_sentiment(spark, folders[1]).collect()}
    assert sorted(landed) == ["2024-05-01", "2024-05-03", "2024-05-04"]
    for _ in range(2):
        rows = {r.score_date: r for r in ingest.sentiment_history_backfill(spark, payloads, *folders).collect()}
        assert {day: tuple(r)[:-1] for day, r in rows.items() if not r.recovered} == landed
        assert [(day, r.score, r.classification, r.ingested_at[:10]) for day, r in rows.items() if r.recovered] == [("2024-05-02", 21, "Greed", "2024-05-04")]
