"""Snapshot and sentiment ingest runs: captured responses -> one landed
snapshot per run date -> raw table.

A run decides per run date which capture lands (the earliest usable one),
lands each new day once under ``dt=`` partitions, appends days the raw table
lacks and reports days that failed.  Reruns change nothing.  Captures are
decoded row by row; only the choice of capture per run date groups rows,
and that choice is made on a projection without the response bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions import epoch_seconds_to_iso, instant_to_iso6
from tickmart.sources import payloads as P
from tickmart.sources import raw
from tickmart.session import work_root
from tickmart.sources.storage import read_or_empty

# Coins kept per snapshot, and the quote currency of the snapshot feed.
DEFAULT_TOP_N = 20
DEFAULT_CURRENCY = "usd"


@dataclass
class IngestRun:
    """What one ingest run did."""

    landed: DataFrame  # rows landed by this run
    failures: DataFrame  # run dates with no usable capture, and why
    audit: DataFrame  # per-day load decision of the raw table

    def write_reports(self, folder: str) -> None:
        """Write the failed run dates and the load audit under ``folder``."""
        self.failures.write.mode("overwrite").parquet(f"{folder}/failures")
        self.audit.write.mode("overwrite").parquet(f"{folder}/load_audit")


def _earliest(df: DataFrame, flag: str) -> DataFrame:
    """Per run date, the earliest capture (``captured_at``, then id) among
    those where ``flag`` holds; one row per run date."""
    first = F.min(F.struct("captured_at", "payload_id"))
    return df.where(F.col(flag)).groupBy("run_date").agg(first.alias("w")).select(
        "run_date", F.col("w.payload_id").alias("payload_id")
    )


def _land_once(spark: SparkSession, rows: DataFrame, day_col: str, folder: str) -> DataFrame:
    """Append rows of days not landed in ``folder`` yet, under ``dt=``
    partitions; returns the rows written."""
    work_root(spark)
    landed_days = read_or_empty(spark, folder, schemas.struct("dt string")).distinct()
    keyed = rows.withColumn("dt", F.col(day_col))
    decision = keyed.select("dt").distinct().join(landed_days, ["dt"], "left_anti").checkpoint(eager=True)
    new = keyed.join(decision, ["dt"], "left_semi")
    new.hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(folder)
    return rows.join(decision.withColumnRenamed("dt", day_col), [day_col], "left_semi")


def market_snapshot_rows(
    payloads: DataFrame, top_n: int = DEFAULT_TOP_N, vs_currency: str = DEFAULT_CURRENCY
) -> tuple[DataFrame, DataFrame]:
    """Raw market rows of each run date's earliest usable capture, limited
    to its ``top_n`` coins by market cap; and the run dates without one."""
    cur = payloads.where(F.col("vs_currency") == vs_currency)
    flags = P.with_elements(cur)
    winners = _earliest(flags.select("run_date", "captured_at", "payload_id", "usable"), "usable")
    chosen = flags.join(winners, ["run_date", "payload_id"], "left_semi")
    top = chosen.select(
        "payload_id", "run_date", "captured_at",
        F.posexplode(P.top_coins(F.col("elements"), top_n)).alias("rank0", "e"),
    )
    coins = top.select("run_date", "captured_at", *P._coin_fields(F.col("e")))
    rows = P.to_raw_market_rows(coins)
    failures = (
        flags.select("run_date").distinct().join(winners, ["run_date"], "left_anti")
        .select("run_date", F.lit("no usable capture").alias("reason"))
    )
    return rows, failures


def market_snapshot_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    landing_folder: str,
    raw_table: str,
    top_n: int = DEFAULT_TOP_N,
    vs_currency: str = DEFAULT_CURRENCY,
) -> IngestRun:
    rows, failures = market_snapshot_rows(payloads, top_n, vs_currency)
    landed = _land_once(spark, rows, "ingested_date", landing_folder)
    audit = raw.load_markets(spark, read_or_empty(spark, landing_folder, schemas.RAW_MARKETS), raw_table)
    return IngestRun(landed=landed, failures=failures, audit=audit)


def sentiment_rows(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each run date's reading from its earliest usable capture (the first
    record dated on the run date); and the run dates without one."""
    env = P.pick_run_date_record(P.sentiment_envelopes(payloads)).withColumn(
        "usable", (F.col("status") == "ok") & F.col("picked").isNotNull()
    )
    winners = _earliest(env.select("run_date", "captured_at", "payload_id", "usable"), "usable")
    chosen = env.join(winners, ["run_date", "payload_id"], "left_semi")
    secs = F.col("picked.r.timestamp").try_cast("bigint")
    rows = chosen.select(
        F.col("run_date").alias("score_date"),
        F.col("picked.r.value").try_cast("int").alias("score"),
        F.col("picked.r.value_classification").alias("classification"),
        epoch_seconds_to_iso(secs).alias("timestamp_utc"),
        instant_to_iso6("captured_at").alias("ingested_at"),
    )
    reason = (
        F.when(F.max((F.col("status") == "ok").cast("int")) == 0, F.lit("no capture without error"))
        .otherwise(F.lit("no record dated on the run date"))
    )
    failures = (
        env.join(winners, ["run_date"], "left_anti").groupBy("run_date").agg(reason.alias("reason"))
    )
    return rows, failures


def sentiment_ingest(
    spark: SparkSession, payloads: DataFrame, landing_folder: str, raw_table: str
) -> IngestRun:
    rows, failures = sentiment_rows(payloads)
    landed = _land_once(spark, rows, "score_date", landing_folder)
    audit = raw.load_sentiment(spark, read_or_empty(spark, landing_folder, schemas.RAW_SENTIMENT), raw_table)
    return IngestRun(landed=landed, failures=failures, audit=audit)


def recovered_days(payloads: DataFrame) -> DataFrame:
    """One reading for every date found in the histories that usable captures carry.

    A response holds a month of daily records, so a day whose own capture failed
    is found in later ones.  The latest capture that has a date wins, with its
    first record of that date.
    """
    env = P.sentiment_envelopes(payloads).where(F.col("status") == "ok")
    records = env.select("payload_id", "captured_at", F.posexplode("records").alias("pos", "r"))
    dated = records.withColumn("score_date", P.record_day(F.col("r.timestamp"))).where("score_date is not null")
    latest = dated.groupBy("score_date").agg(F.max(F.struct("captured_at", "payload_id", (-F.col("pos")).alias("place"), "r")).alias("w"))
    return latest.select(
        "score_date",
        F.col("w.r.value").try_cast("int").alias("score"),
        F.col("w.r.value_classification").alias("classification"),
        epoch_seconds_to_iso(F.col("w.r.timestamp").try_cast("bigint")).alias("timestamp_utc"),
        instant_to_iso6("w.captured_at").alias("ingested_at"),
    )


def sentiment_history_backfill(spark: SparkSession, payloads: DataFrame, landing_folder: str, raw_table: str) -> DataFrame:
    """Append days that the raw sentiment table lacks but captured histories hold.

    Days already in the table stay as they are, so a second run adds nothing.
    Returns the table with ``recovered``, true for days that never landed
    themselves.
    """
    raw.load_sentiment(spark, recovered_days(payloads), raw_table)
    landed = read_or_empty(spark, landing_folder, schemas.RAW_SENTIMENT).select("score_date").distinct().withColumn("landed", F.lit(True))
    stored = raw.read_raw_sentiment(spark, raw_table).join(landed, "score_date", "left")
    return stored.select(*schemas.RAW_SENTIMENT_COLUMNS, F.col("landed").isNull().alias("recovered"))


@dataclass
class LandOnceRun:
    """Result of a write-once landing: every landed run date and the number
    of captures this run did not land."""

    landed: DataFrame
    skipped_captures: int


def landing_write_once(spark: SparkSession, payloads: DataFrame, folder: str) -> LandOnceRun:
    """Land each run date's earliest capture as it was received, once.

    A run date already in ``folder`` (from this or an earlier run) is
    skipped, and so is every later capture of a run date.  Returns one row
    per landed run date with the capture that won, and the skipped count.
    """
    cols = schemas.MARKET_PAYLOADS.names
    stamps = payloads.select("run_date", "captured_at", "payload_id", F.lit(True).alias("all"))
    winners = _earliest(stamps, "all")
    first = payloads.join(winners, ["run_date", "payload_id"], "left_semi").select(*cols)
    newly = _land_once(spark, first, "run_date", folder)
    total = payloads.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    written = newly.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    landed = read_or_empty(spark, folder, schemas.MARKET_PAYLOADS)
    return LandOnceRun(landed=landed.select("run_date", "payload_id", "captured_at"), skipped_captures=total - written)
