"""Upserts from a stream as an append-only log of its micro-batches.

Each micro-batch writes its rows into a ``batch=`` folder of its own inside the
partitions it touches; nothing stored earlier is read, moved or replaced.  The
copies of a key meet when the log is read, where the greatest ``seq`` wins,
whatever day or batch a copy carries.  The result is therefore the same for
every split of the stream into batches.  A batch that is replayed after a
failure replaces only its own folders, so a kill at any point loses nothing.

A log belongs to one stream checkpoint, which numbers its batches: a stream
with a new checkpoint needs a new log.  :func:`compact` copies the winning rows
into a new folder, which keeps reads short once many batches have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.operators.dedup import latest_per_key
from tickmart.sources.landing import write_partitions
from tickmart.sources.storage import read_or_empty

#: The batch number of compacted rows; a stream's own numbers start at 0.
COMPACTED = -1


def append_batch(
    rows: DataFrame, batch_id: int, log: str, schema: StructType, keys: Sequence[str], partitions: Sequence[str]
) -> None:
    """Write the newest row of each key of one micro-batch under ``batch_id``."""
    newest = latest_per_key(rows.select(*schema.names), keys, ["seq"])
    write_partitions(newest.withColumn("batch", F.lit(batch_id)), log, [*partitions, "batch"], within=keys)


def read_latest(spark: SparkSession, log: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """One row for each key of the log: the copy with the greatest ``seq``."""
    return latest_per_key(read_or_empty(spark, log, schema), keys, ["seq"])


def compact(
    spark: SparkSession, log: str, into: str, schema: StructType, keys: Sequence[str], partitions: Sequence[str]
) -> None:
    """Write the winning rows of ``log`` as a new log in the folder ``into``.

    Run it while the stream is stopped, then restart the stream with the new
    folder and its old checkpoint.  The old log stays as it is; drop it when
    nothing reads it any more.
    """
    append_batch(read_or_empty(spark, log, schema), COMPACTED, into, schema, keys, partitions)


def with_trade_day(df: DataFrame) -> DataFrame:
    """Adds ``dt``, the UTC trade date of ``trade_time_ms`` as text."""
    return df.withColumn("dt", F.date_format(F.timestamp_millis("trade_time_ms"), "yyyy-MM-dd"))
