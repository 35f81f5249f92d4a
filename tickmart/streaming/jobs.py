"""Streaming tick jobs: landing, upserts, incremental loads, daily bars and
hourly counts.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Writes are either the exactly-once file sink
or ``foreachBatch`` writes into folders of the batch's own (see
:mod:`tickmart.streaming.batchlog`), so a batch replayed after a failure
leaves the same tables.  No watermark is used: a late tick of any age still
lands, replaces its earlier copy and updates its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from tickmart import schemas
from tickmart.sources.messages import (
    DEFAULT_PAIRS,
    classify_messages,
    keep_pairs,
    normalize_pair,
    rejected_messages,
    ticks_from_classified,
)
from tickmart.sources.storage import deal_folders, read_or_empty
from tickmart.streaming.batchlog import append_batch, read_latest, with_trade_day
from tickmart.streaming.livebars import LiveBars

# Landing log layout: sequence number, the nine tick columns, and the
# symbol, trade date and trade hour buckets.
LANDING_LOG = StructType(
    [
        *schemas.SEQ_TICKS.fields,
        StructField("dt", StringType(), True),
        StructField("hour", IntegerType(), True),
    ]
)

# A trade's identity: ids are numbered per pair.
TICK_KEYS = ["symbol", "trade_id"]

# Log of upserted ticks, partitioned by symbol, trade date and batch.
UPSERTED = StructType([*schemas.SEQ_TICKS.fields, StructField("dt", StringType(), True)])

# Log of valid messages behind the hourly counts.
HOUR_MESSAGES = StructType(
    [
        StructField("seq", schemas.TRADE_MESSAGES["seq"].dataType, True),
        StructField("symbol", StringType(), True),
        StructField("hour_start", TimestampType(), True),
        StructField("trade_id", schemas.RAW_TRADES["trade_id"].dataType, True),
        StructField("dt", StringType(), True),
    ]
)

REJECTS = schemas.struct("seq bigint, received_at timestamp, value string, reason string")


def _valid_all_pairs(messages: DataFrame) -> DataFrame:
    """Valid ticks of every pair, pair trimmed and upper-cased."""
    ticks = ticks_from_classified(classify_messages(messages))
    return ticks.withColumn("symbol", normalize_pair(F.col("symbol")))


def landing_rows(messages: DataFrame, pairs: Sequence[str] = DEFAULT_PAIRS) -> DataFrame:
    """Valid ticks of the configured pairs with their landing buckets."""
    ticks = keep_pairs(ticks_from_classified(classify_messages(messages)), pairs)
    hour = F.hour(F.timestamp_millis("trade_time_ms")).cast("int")
    return with_trade_day(ticks).withColumn("hour", hour).select(*LANDING_LOG.names)


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "300 seconds").start()


def start_landing(
    messages: DataFrame,
    landing_folder: str,
    checkpoint: str,
    pairs: Sequence[str] = DEFAULT_PAIRS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append valid ticks of ``pairs`` to the landing log, partitioned by
    symbol, trade date and hour, through the exactly-once file sink."""
    writer = (
        deal_folders(landing_rows(messages, pairs), ["symbol", "dt"])
        .writeStream.format("parquet")
        .option("path", landing_folder)
        .option("checkpointLocation", checkpoint)
        .partitionBy("symbol", "dt", "hour")
        .outputMode("append")
    )
    return _run(writer, available_now, processing_time)


def read_landing_log(spark: SparkSession, landing_folder: str) -> DataFrame:
    return read_or_empty(spark, landing_folder, LANDING_LOG)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The upserted ticks: one row per (symbol, trade_id), the greatest ``seq``."""
    return read_latest(spark, table, UPSERTED, TICK_KEYS)


def _upsert(ticks: DataFrame, batch_id: int, table: str) -> None:
    append_batch(with_trade_day(ticks), batch_id, table, UPSERTED, TICK_KEYS, ["symbol", "dt"])


def start_upsert(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    pairs: Sequence[str] = DEFAULT_PAIRS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of valid pair ticks into the tick table."""
    ticks = keep_pairs(ticks_from_classified(classify_messages(messages)), pairs)

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch, batch_id, table)

    writer = ticks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def load_landed(spark: SparkSession, landing_folder: str, table: str, checkpoint: str) -> None:
    """Move everything landed since the last run into the tick table, then
    stop.  The checkpoint remembers which landed files were loaded, so each
    run reads only new files; a run with nothing new changes nothing."""
    stream = spark.readStream.schema(LANDING_LOG).parquet(landing_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.select(*schemas.SEQ_TICKS.names), batch_id, table)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()


def start_ingest(
    messages: DataFrame,
    landing_folder: str,
    rejects_folder: str,
    table: str,
    checkpoint: str,
    pairs: Sequence[str] = DEFAULT_PAIRS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The full trade ingest: per micro-batch, rejected messages go to the
    reject output, valid pair ticks land by symbol, day and hour, and the
    tick table is upserted.

    Each output is written under a ``batch=`` folder that only a replay of
    the same batch replaces.  Restarting after a stop at any point therefore
    ends with the same tables as an uninterrupted run.
    """
    wanted = sorted({p.strip().upper() for p in pairs})

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch).persist()
        try:
            (
                rejected_messages(classified)
                .withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(rejects_folder)
            )
            ticks = keep_pairs(ticks_from_classified(classified), wanted)
            hour = F.hour(F.timestamp_millis("trade_time_ms")).cast("int")
            landed = with_trade_day(ticks).withColumn("hour", hour).select(*LANDING_LOG.names)
            (
                deal_folders(landed, ["symbol", "dt"])
                .write.mode("overwrite")
                .partitionBy("symbol", "dt", "hour")
                .parquet(f"{landing_folder}/batch={batch_id}")
            )
            _upsert(ticks, batch_id, table)
        finally:
            classified.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def read_rejects(spark: SparkSession, rejects_folder: str) -> DataFrame:
    return read_or_empty(spark, rejects_folder, REJECTS)


def start_daily_bars(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the daily bars of every pair current; each batch recomputes only the days it touches."""
    bars = LiveBars(messages.sparkSession, store)
    writer = _valid_all_pairs(messages).writeStream.foreachBatch(bars.apply).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def read_daily_bars(spark: SparkSession, store: str) -> DataFrame:
    """The daily bars of all ticks that have arrived; no tick is read."""
    return LiveBars(spark, store).read()


def start_hourly_counts(
    messages: DataFrame,
    message_log: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Log the pair, trade hour and trade id of every valid message."""

    def process(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.timestamp_millis("trade_time_ms"))
        append_batch(with_trade_day(batch).withColumn("hour_start", hour), batch_id, message_log, HOUR_MESSAGES, ["seq"], ["dt"])

    writer = _valid_all_pairs(messages).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def hourly_counts(spark: SparkSession, message_log: str) -> DataFrame:
    """Distinct ticks and valid messages per pair and trade hour; a message counts once."""
    per_trade = (
        read_latest(spark, message_log, HOUR_MESSAGES, ["seq"])
        .groupBy("symbol", "hour_start", "trade_id").agg(F.count(F.lit(1)).alias("messages"))
    )
    return per_trade.groupBy("symbol", "hour_start").agg(F.count("trade_id").alias("ticks"), F.sum("messages").alias("messages"))
