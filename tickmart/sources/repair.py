"""Repair of a raw tick table whose loads skip every pair-day it already holds.

Such loads never pick up ticks that land after a pair-day's first load.  The
landed log still has them: a repair adds each trade without a copy in the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions import iso_instant
from tickmart.operators.dedup import latest_per_key
from tickmart.sources import raw
from tickmart.sources.landing import landed_tick_rows
from tickmart.sources.storage import written

#: Time between two loads, counted from midnight UTC.
LOAD_EVERY = dt.timedelta(minutes=15)


def _identified(ticks: DataFrame) -> DataFrame:
    return ticks.where("trade_id is not null and symbol is not null")


def first_loads(landed: DataFrame, every: dt.timedelta = LOAD_EVERY) -> DataFrame:
    """The landed rows that periodic loads took, each pair-day once.

    The first load after a pair-day's first row takes what has landed before it;
    later loads skip the pair-day.
    """
    micros = int(every.total_seconds() * 1_000_000)
    rows = landed_tick_rows(_identified(landed)).withColumn("landed_at", F.unix_micros(iso_instant("ingested_at")))
    first = rows.groupBy("symbol", "dt").agg(F.min("landed_at").alias("first"))
    loads = first.select("symbol", "dt", (F.floor(F.col("first") / micros) * micros + micros).alias("loaded_at"))
    return rows.join(loads, ["symbol", "dt"]).where("landed_at < loaded_at").select(*schemas.RAW_TRADE_COLUMNS)


def missing_ticks(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The newest landed copy of each trade of which ``stored`` holds none.

    A trade is a trimmed upper-cased pair and a trade id.  The newest copy has the
    greatest ``ingested_at``, then price, quantity and remaining columns.  One
    aggregation finds both the copy and whether the trade is stored.
    """
    def side(ticks: DataFrame, is_stored: bool) -> DataFrame:
        pair = F.upper(F.trim("symbol"))
        return _identified(ticks).select(*schemas.RAW_TRADE_COLUMNS, F.lit(is_stored).alias("stored")).withColumn("symbol", pair)

    both = side(landed, False).unionByName(side(stored, True))
    newest = latest_per_key(both, ["symbol", "trade_id"], ["stored", "ingested_at", "price", "quantity"])
    return newest.where("not stored").select(*schemas.RAW_TRADE_COLUMNS)


def repair_ticks(spark: SparkSession, landed: DataFrame, table_path: str, added_folder: str) -> DataFrame:
    """Append what the raw tick table lacks and return it, as written to the new folder ``added_folder``.

    Stored rows stay as they are.  A second repair adds nothing, and one that was
    stopped before it appended is made good by the next.
    """
    added = written(missing_ticks(landed, raw.read_raw_trades(spark, table_path)), added_folder)
    raw.append_trades(added, table_path)
    return added
