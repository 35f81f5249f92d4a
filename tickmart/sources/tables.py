"""Typed readers of the captured feeds and landed tables in a data folder.

Each reader applies the fixed schema instead of inferring one, so a file
whose types drift fails loudly rather than changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas
from tickmart.session import table_path

_SCHEMAS = {
    "trade_messages": schemas.TRADE_MESSAGES,
    "trade_ticks": schemas.RAW_TRADES,
    "market_payloads": schemas.MARKET_PAYLOADS,
    "market_snapshots": schemas.RAW_MARKETS,
    "sentiment_payloads": schemas.SENTIMENT_PAYLOADS,
    "sentiment_readings": schemas.RAW_SENTIMENT,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_messages")


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_ticks")


def market_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_payloads")


def market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_snapshots")


def sentiment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_payloads")


def sentiment_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_readings")
