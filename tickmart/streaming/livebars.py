"""Daily bars that a stream keeps current by recomputing only the days a batch touches.

A store has three folders, each partitioned by ``batch`` so that a repeated
batch replaces only what it wrote itself:

* ``trades``: the trade date and ``seq`` of each trade's copies, in blocks of
  trade ids.  It tells which copy of a trade is the newest and on which day it lies;
* ``ticks``: accepted copies by trade date.  When a newer copy moves a trade to
  another day, the day it leaves gets a marker, the same trade without a price,
  so that each day's bars follow from that day's folder alone;
* ``bars``: the bars of the pair-days that each batch touched, without a trade
  count where no valid tick is left.

Exchanges number a pair's trades in order, so a batch looks up few id blocks.
A store belongs to one stream checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tickmart import schemas
from tickmart.operators.dedup import latest_per_key
from tickmart.sources.landing import write_partitions
from tickmart.sources.storage import read_or_empty, read_partitions, touched
from tickmart.streaming.batchlog import COMPACTED, with_trade_day

#: A trade's identity: ids are numbered per pair.
TRADE = ["symbol", "trade_id"]
PAIR_DAY = ["symbol", "dt"]
#: Trade ids in one block of the index.
BLOCK_IDS = 1_000_000

TRADES = schemas.struct("seq bigint, symbol string, trade_id bigint, dt string, block bigint, batch int")
TICKS = schemas.struct(
    "seq bigint, symbol string, trade_id bigint, price double, quantity double, trade_time_ms bigint, dt string, batch int"
)
BARS = schemas.struct(
    "symbol string, dt string, open_price double, high_price double, low_price double, close_price double, "
    "volume_usd double, trade_count bigint, vwap double, computed_by bigint, batch int"
)


def _bars(ticks: DataFrame) -> DataFrame:
    tick = F.struct("trade_time_ms", "trade_id", "price")
    volume = F.sum(F.col("price") * F.col("quantity"))
    return ticks.groupBy(*PAIR_DAY).agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        volume.alias("volume_usd"),
        F.count(F.lit(1)).alias("trade_count"),
        F.try_divide(volume, F.sum("quantity")).alias("vwap"),
    )


@dataclass
class LiveBars:
    """The daily bars of every pair and what is needed to keep them current."""

    spark: SparkSession
    root: str

    def _write(self, rows: DataFrame, batch_id: int, name: str, schema: StructType, partitions: list[str]) -> None:
        rows = rows.withColumn("batch", F.lit(batch_id).cast(IntegerType())).select(*schema.names)
        # bars have one folder for each batch, the other tables many
        write_partitions(rows, f"{self.root}/{name}", [*partitions, "batch"], within=TRADE if partitions else ())

    def _changes(self, newest: DataFrame, batch_id: int) -> DataFrame:
        """Copies newer than those stored, and markers for the days that their trades leave."""
        blocks = touched(newest, ["block"])
        stored = read_partitions(self.spark, f"{self.root}/trades", TRADES, ["block"], blocks).where(F.col("batch") < batch_id)
        known = latest_per_key(stored.join(newest.select(*TRADE), TRADE, "left_semi").select("seq", *TRADE, "dt"), TRADE, ["seq"])
        known = known.select(*TRADE, F.col("seq").alias("known_seq"), F.col("dt").alias("left_day"))
        newer = newest.join(known, TRADE, "left").where("known_seq is null or seq > known_seq")
        # one pass gives a trade's new copy and, if it moved, the marker for its old day
        copy = F.struct("dt", "price", "quantity", "trade_time_ms", F.lit(False).alias("marker"))
        marker = F.struct(
            F.col("left_day").alias("dt"), F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("quantity"),
            F.lit(None).cast("bigint").alias("trade_time_ms"), F.lit(True).alias("marker"),
        )
        both = F.when(F.col("left_day") != F.col("dt"), F.array(copy, marker)).otherwise(F.array(copy))
        return newer.select("seq", *TRADE, "block", F.inline(both))

    def apply(self, ticks: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of valid ticks; the same batch again changes nothing."""
        block = F.floor(F.col("trade_id") / BLOCK_IDS)
        newest = latest_per_key(with_trade_day(ticks).withColumn("block", block), TRADE, ["seq"]).persist()
        changes = None
        try:
            changes = self._changes(newest, batch_id).persist()
            days = touched(changes, ["dt"])
            if not days:
                return
            self._write(changes, batch_id, "ticks", TICKS, ["dt"])
            day_ticks = read_partitions(self.spark, f"{self.root}/ticks", TICKS, ["dt"], days)
            pair_days = changes.select(*PAIR_DAY).distinct()
            latest = latest_per_key(day_ticks.join(pair_days, PAIR_DAY, "left_semi").drop("batch"), [*TRADE, "dt"], ["seq"])
            bars = pair_days.join(_bars(latest.where(F.col("price") > 0)), PAIR_DAY, "left")
            self._write(bars.withColumn("computed_by", F.lit(batch_id).cast("bigint")), batch_id, "bars", BARS, [])
            self._write(changes.where("not marker"), batch_id, "trades", TRADES, ["block"])
        finally:
            newest.unpersist()
            if changes is not None:
                changes.unpersist()

    def read(self) -> DataFrame:
        """The current bar of each pair and day that has a valid tick."""
        stored = read_or_empty(self.spark, f"{self.root}/bars", BARS).drop("batch")
        current = latest_per_key(stored, PAIR_DAY, ["computed_by"]).where("trade_count is not null")
        return current.select("symbol", F.col("dt").cast("date").alias("trade_date"), *BARS.names[2:9])

    def compact(self, into: str) -> LiveBars:
        """A copy of the store in the new folder ``into`` without superseded rows.

        Run it while the stream is stopped, then restart the stream with the
        copy and its old checkpoint.
        """
        copy = LiveBars(self.spark, into)
        for name, schema, keys, order, partitions in (
            ("trades", TRADES, TRADE, "seq", ["block"]), ("ticks", TICKS, [*TRADE, "dt"], "seq", ["dt"]), ("bars", BARS, PAIR_DAY, "computed_by", []),
        ):
            rows = read_or_empty(self.spark, f"{self.root}/{name}", schema).drop("batch")
            copy._write(latest_per_key(rows, keys, [order]), COMPACTED, name, schema, partitions)
        return copy
