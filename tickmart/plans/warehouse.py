"""The whole warehouse from its captured feeds: landing, raw tables, star schema, checks.

A warehouse is one folder.  Feeds land once and raw tables only grow, so a run
loads what is new.  Every run builds the star schema into a folder of its own
and evaluates the declared checks on it; only then does an entry in ``builds``
make it the published build.  A run that stops earlier leaves the build before
it published and readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.plans import ingest, quality, refresh
from tickmart.plans.stream_jobs import _message_log
from tickmart.session import fresh_folder, use_utc
from tickmart.sources import raw, tables
from tickmart.sources.storage import read_or_empty
from tickmart.streaming import jobs
from tickmart.streaming.source import read_message_stream

BUILDS = schemas.struct("number bigint, folder string, status string, loaded_at timestamp")


@dataclass
class Warehouse:
    """Folders of one warehouse."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def load_trades(self, messages: DataFrame) -> None:
        """Ingest new messages of a stream: rejects with their reason, landed ticks, the raw tick table."""
        jobs.start_ingest(
            messages, self.path("landing/ticks"), self.path("rejects"), self.path("raw/trades"), self.path("checkpoints/trades")
        ).awaitTermination()

    def load_markets(self, payloads: DataFrame) -> None:
        run = ingest.market_snapshot_ingest(self.spark, payloads, self.path("landing/markets"), self.path("raw/markets"))
        run.write_reports(self.path("reports/markets"))

    def load_sentiment(self, payloads: DataFrame) -> None:
        run = ingest.sentiment_ingest(self.spark, payloads, self.path("landing/sentiment"), self.path("raw/sentiment"))
        run.write_reports(self.path("reports/sentiment"))

    def raw_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Raw ticks (the latest copy of each), snapshots and mood readings."""
        return (
            jobs.read_upserted(self.spark, self.path("raw/trades")).select(*schemas.RAW_TRADE_COLUMNS),
            raw.read_raw_markets(self.spark, self.path("raw/markets")),
            raw.read_raw_sentiment(self.spark, self.path("raw/sentiment")),
        )

    def write_trade_audit(self) -> None:
        """Per day and source pair, landed copies and the trades that the raw table holds."""
        landed = jobs.read_landing_log(self.spark, self.path("landing/ticks")).groupBy("symbol", "dt").agg(F.count("*").alias("landed_rows"))
        loaded = jobs.read_upserted(self.spark, self.path("raw/trades")).groupBy("symbol", "dt").agg(F.count("*").alias("loaded_rows"))
        audit = landed.join(loaded, ["symbol", "dt"], "left").fillna(0, ["loaded_rows"])
        audit.write.mode("overwrite").parquet(self.path("reports/trades/load_audit"))

    def builds(self) -> DataFrame:
        """Every finished build with the outcome of its checks."""
        return read_or_empty(self.spark, self.path("builds/*"), BUILDS)

    def published(self, passed_only: bool = False) -> refresh.Layout | None:
        """The latest finished build, or the latest that passed all checks."""
        builds = self.builds().where("status = 'passed'") if passed_only else self.builds()
        latest = builds.agg(F.max_by("folder", "number")).first()[0]
        return refresh.Layout(self.path(f"stars/{latest}")) if latest else None

    def build(self, loaded_at: dt.datetime | None = None, check: Callable = quality.quality_gate) -> refresh.Layout:
        """Build the star schema from the raw tables, evaluate every check, then publish the build with its status."""
        loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
        folder = uuid.uuid4().hex[:12]
        layout = refresh.star_schema_refresh(self.spark, *self.raw_tables(), self.path(f"stars/{folder}"), loaded_at=loaded_at)
        result = check(self.spark, refresh.models_of(self.spark, layout), self.path(f"checks/{folder}"))
        number = (self.builds().agg(F.max("number")).first()[0] or 0) + 1
        entry = self.spark.createDataFrame([(number, folder, "passed" if result.passed else "failed", loaded_at)], BUILDS)
        entry.coalesce(1).write.parquet(self.path(f"builds/{folder}"))
        return layout


def warehouse_build_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the three captured feeds into an empty warehouse and build it; returns the published fact."""
    use_utc(spark)
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    warehouse.load_trades(read_message_stream(spark, _message_log(spark, data_dir)))
    warehouse.load_markets(tables.market_payloads(spark, data_dir))
    warehouse.load_sentiment(tables.sentiment_payloads(spark, data_dir))
    warehouse.write_trade_audit()
    warehouse.build()
    return refresh.read_fact(spark, warehouse.published())
