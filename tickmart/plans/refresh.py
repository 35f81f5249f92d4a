"""Star-schema refresh: rebuild every model from the raw tables and write
each layer to its own folder.

Layout under the output root:

* staging — ``stg_trades``, ``stg_markets`` and ``stg_sentiment`` stay unwritten
  frames of the build that made them, as they are cheap to recompute;
* ``intermediate/daily_ohlcv``, ``intermediate/coin_daily_metrics``;
* ``marts/dim_coin``, ``marts/dim_date``, ``marts/dim_sentiment``,
  ``marts/fact_trades``.

Intermediate tables are written first and the marts are built from the
written tables, which cuts lineage and lets the coin dimension and the fact
share one read of the metrics.  Bars, metrics and the fact hold one row per
pair-day or coin-day, so they are partitioned by month (``month`` =
``yyyy-MM``): few files, and an incremental refresh replaces whole months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import bars as bars_ops
from tickmart.operators import dims, fact, metrics, reports, staging
from pyspark.sql.types import StringType, StructField, StructType

from tickmart.schemas import struct
from tickmart.sources.storage import read_partitions

METRICS_SCHEMA = struct(
    "coin_id string, symbol string, name string, market_date date, open_price double, high_price double, "
    "low_price double, close_price double, volume_usd double, market_cap_usd bigint, trade_count bigint, "
    "vwap double, rolling_7d_avg_price double"
)
BARS_SCHEMA = struct(
    "symbol string, trade_date date, open_price double, high_price double, low_price double, close_price double, "
    "volume_usd double, trade_count bigint, vwap double"
)
FACT_SCHEMA = struct(
    "trade_id string, date_key string, coin_key string, sentiment_key string, open_price double, "
    "high_price double, low_price double, close_price double, volume_usd double, market_cap_usd bigint, "
    "trade_count bigint, vwap double, rolling_7d_avg_price double, loaded_at timestamp"
)


@dataclass
class Layout:
    """Where a build's tables are, and the staging frames it was made from."""

    root: str
    staged: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, layer: str, model: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{model}"

    @property
    def metrics(self) -> str:
        return self.path("intermediate", "coin_daily_metrics")

    @property
    def bars(self) -> str:
        return self.path("intermediate", "daily_ohlcv")

    @property
    def fact(self) -> str:
        return self.path("marts", "fact_trades")

    def mart(self, name: str) -> str:
        return self.path("marts", name)


def month_of(col: str):
    """The ``yyyy-MM`` month partition value of a date column."""
    return F.date_format(F.col(col), "yyyy-MM")


def write_by_month(df: DataFrame, path: str, date_col: str, whole: bool = False) -> None:
    """Write ``df`` partitioned by the month of ``date_col``, replacing the
    ``whole`` table or only the months present in ``df``."""
    (
        df.withColumn("month", month_of(date_col))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def _read_monthly(spark: SparkSession, path: str, schema: StructType, months: Sequence[str | None] | None = None) -> DataFrame:
    """A table written by month, or only the given ``months`` of it."""
    with_month = StructType([*schema.fields, StructField("month", StringType(), True)])
    if months is None:
        return spark.read.schema(with_month).parquet(path).select(*schema.names)
    return read_partitions(spark, path, with_month, ["month"], [(m,) for m in months]).select(*schema.names)


def read_bars(spark: SparkSession, layout: Layout, months: Sequence[str | None] | None = None) -> DataFrame:
    return _read_monthly(spark, layout.bars, BARS_SCHEMA, months)


def read_metrics(spark: SparkSession, layout: Layout, months: Sequence[str | None] | None = None) -> DataFrame:
    return _read_monthly(spark, layout.metrics, METRICS_SCHEMA, months)


def read_fact(spark: SparkSession, layout: Layout) -> DataFrame:
    return _read_monthly(spark, layout.fact, FACT_SCHEMA)


def read_mart(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return spark.read.parquet(layout.mart(name))


def stored_star(spark: SparkSession, layout: Layout) -> DataFrame:
    """A written build's fact joined back to its dimensions, from the written tables alone."""
    dimensions = (read_mart(spark, layout, name) for name in ("dim_coin", "dim_date", "dim_sentiment"))
    return reports.fact_star_view(read_fact(spark, layout), *dimensions)


def dim_coin_from_metrics(m: DataFrame) -> DataFrame:
    """The coin dimension from metric rows, which hold every staged coin-day
    with its symbol and name."""
    return dims.dim_coin(m.select("coin_id", "symbol", "name", "market_date"))


def star_schema_refresh(
    spark: SparkSession,
    raw_trades: DataFrame,
    raw_markets: DataFrame,
    raw_sentiment: DataFrame,
    out_root: str,
    start: dt.date = dims.CALENDAR_START,
    end: dt.date = dims.CALENDAR_END,
    loaded_at: dt.datetime | None = None,
    pair_map: Mapping[str, str] | None = None,
) -> Layout:
    """Rebuild and write every model; returns where they were written."""
    stg_t = staging.stg_trades(raw_trades)
    stg_m = staging.stg_markets(raw_markets)
    stg_s = staging.stg_sentiment(raw_sentiment)
    layout = Layout(out_root, {"stg_markets": stg_m, "stg_sentiment": stg_s, "stg_trades": stg_t})

    bars = bars_ops.daily_ohlcv(stg_t)
    write_by_month(bars, layout.bars, "trade_date", whole=True)
    found = metrics.coin_daily_metrics(stg_m, read_bars(spark, layout), pair_map)
    write_by_month(found, layout.metrics, "market_date", whole=True)
    m = read_metrics(spark, layout)

    dim_coin_from_metrics(m).write.mode("overwrite").parquet(layout.mart("dim_coin"))
    dims.dim_date(spark, start, end).write.mode("overwrite").parquet(layout.mart("dim_date"))
    dims.dim_sentiment(stg_s).write.mode("overwrite").parquet(layout.mart("dim_sentiment"))
    f = fact.fact_trades(m, stg_s, start, end, loaded_at, keep_market_date=True)
    write_by_month(f, layout.fact, "market_date", whole=True)
    return layout


def models_of(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Every model of a written build, by name with its staging frames."""
    return {
        **layout.staged,
        "daily_ohlcv": read_bars(spark, layout),
        "coin_daily_metrics": read_metrics(spark, layout),
        "dim_coin": read_mart(spark, layout, "dim_coin"),
        "dim_date": read_mart(spark, layout, "dim_date"),
        "dim_sentiment": read_mart(spark, layout, "dim_sentiment"),
        "fact_trades": read_fact(spark, layout),
    }
