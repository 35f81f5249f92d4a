"""Raw tables: conforming landed data, idempotent day loads, merges and
rebuilds.

Raw tables are Parquet folders partitioned by their load day, so finding the
days already loaded reads only the partitions of the incoming days.  Every load
decides what to skip from the table's state before the write: the per-day
decision (one row per day, or per pair-day for ticks) is checkpointed to the
shared checkpoint folder, then only new days are appended.  Running a load
twice therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tickmart import schemas
from tickmart.operators.dedup import latest_per_key
from tickmart.session import work_root
from tickmart.sources.storage import ensure_table, read_or_empty, read_partitions, touched

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


class LoadError(RuntimeError):
    """A load found nothing to load or met a value it cannot convert."""


def _conform_column(df: DataFrame, name: str, target) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    source = df.schema[name].dataType
    col = F.col(name)
    if source == target:
        return col.alias(name)
    converted = col.try_cast(target)
    numeric_source = isinstance(source, _INTEGRAL + _FRACTIONAL)
    if isinstance(target, _INTEGRAL) and numeric_source:
        # Whole, in range, and unchanged when converted back.
        lossless = converted.isNotNull() & (converted.cast(source) == col)
    elif isinstance(target, _FRACTIONAL) and isinstance(source, _INTEGRAL):
        # Large whole numbers may not be exact as doubles.
        lossless = converted.isNotNull() & (converted.cast(source) == col)
    else:
        lossless = converted.isNotNull()
    message = F.concat(F.lit(f"cannot convert {name} without loss: "), col.cast("string"))
    return (
        F.when(col.isNull(), F.lit(None).cast(target))
        .when(lossless, converted)
        .otherwise(F.raise_error(message).cast(target))
        .alias(name)
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Hold ``df`` to ``schema``: its column order and types, missing columns
    as null.  A value that would change in conversion (a fraction into a
    whole-number column, text that is not a number) fails the job."""
    return df.select(*[_conform_column(df, f.name, f.dataType) for f in schema.fields])


def raw_conform_markets(spark: SparkSession, landed: DataFrame, table_path: str) -> DataFrame:
    """Create the raw market table if absent (left as is if present) and
    return the landed rows held to its schema."""
    ensure_table(spark, table_path, schemas.RAW_MARKETS)
    return conform(landed, schemas.RAW_MARKETS)


def _checkpointed(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _null_safe_on(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    cond = None
    for n in names:
        c = left[n].eqNullSafe(right[n])
        cond = c if cond is None else cond & c
    return cond


def append_new_days(
    spark: SparkSession,
    landed: DataFrame,
    table_path: str,
    schema: StructType,
    day_keys: Sequence[Column],
    key_names: Sequence[str],
    partition_cols: Sequence[str],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Append the landed rows of each day the table does not hold yet.

    ``day_keys`` compute a row's load day (or pair-day); a day present in
    the table is skipped whole.  With ``drop_null_keys`` rows with a null
    key are never loaded; otherwise a null key is a day of its own, matched
    null-safely.  Returns the per-day audit: ``status`` loaded or skipped,
    ``landed_rows`` and ``loaded_rows``.
    """
    key_names = list(key_names)
    keyed = landed.select(
        *[c for c in landed.columns if c not in key_names],
        *[k.alias(n) for k, n in zip(day_keys, key_names)],
    )
    if drop_null_keys:
        for n in key_names:
            keyed = keyed.where(F.col(n).isNotNull())
    counts = keyed.groupBy(*key_names).agg(F.count(F.lit(1)).alias("landed_rows"))
    counts = _checkpointed(counts)
    stored = read_partitions(spark, table_path, _with_keys(schema, key_names), partition_cols, touched(counts, partition_cols))
    existing = stored.select(*key_names).distinct().withColumn("present", F.lit(True))
    joined = counts.join(existing, _null_safe_on(counts, existing, key_names), "left")
    decision = _checkpointed(
        joined.select(
            *[counts[n] for n in key_names],
            "landed_rows",
            F.when(F.col("present"), F.lit("skipped")).otherwise(F.lit("loaded")).alias("status"),
        )
    )
    todo = decision.where(F.col("status") == "loaded").select(*key_names)
    new_rows = keyed.join(todo, _null_safe_on(keyed, todo, key_names), "left_semi")
    out_cols = [c for c in schema.names if c not in key_names] + key_names
    (
        new_rows.select(*out_cols)
        .hint("rebalance", *partition_cols)
        .write.mode("append")
        .partitionBy(*partition_cols)
        .parquet(table_path)
    )
    return decision.select(
        *key_names,
        "status",
        "landed_rows",
        F.when(F.col("status") == "loaded", F.col("landed_rows")).otherwise(F.lit(0)).alias("loaded_rows"),
    )


def _with_keys(schema: StructType, key_names: Sequence[str]) -> StructType:
    fields = [f for f in schema.fields]
    for n in key_names:
        if n not in schema.names:
            fields.append(StructField(n, StringType(), True))
    return StructType(fields)


def load_markets(spark: SparkSession, landed: DataFrame, table_path: str) -> DataFrame:
    """Append landed snapshot days (by ``ingested_date``) not in the raw
    market table; returns the per-day audit."""
    return append_new_days(
        spark, conform(landed, schemas.RAW_MARKETS), table_path, schemas.RAW_MARKETS,
        [F.col("ingested_date")], ["ingested_date"], ["ingested_date"],
    )


def load_sentiment(spark: SparkSession, landed: DataFrame, table_path: str) -> DataFrame:
    """Append landed sentiment days (by ``score_date``) not in the raw
    sentiment table; returns the per-day audit."""
    return append_new_days(
        spark, conform(landed, schemas.RAW_SENTIMENT), table_path, schemas.RAW_SENTIMENT,
        [F.col("score_date")], ["score_date"], ["score_date"],
    )


# Keys of a tick load: the pair-day.  The raw tick table is partitioned by
# the day only; the pair key is a stored column, so a long tail of rarely
# traded pairs does not turn into a long tail of tiny folders.
TRADE_LOAD_KEYS = ["load_symbol", "load_dt"]
TRADE_PARTITIONS = ["load_dt"]


def load_trades(spark: SparkSession, landed: DataFrame, table_path: str) -> DataFrame:
    """Append landed tick pair-days (upper-cased pair, trade date text) not
    in the raw tick table, rows as landed; returns the per pair-day audit."""
    keys = [F.upper("symbol"), F.substring("trade_time_utc", 1, 10)]
    return append_new_days(
        spark, conform(landed, schemas.RAW_TRADES), table_path, schemas.RAW_TRADES,
        keys, TRADE_LOAD_KEYS, TRADE_PARTITIONS, drop_null_keys=False,
    )


def read_raw_markets(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, schemas.RAW_MARKETS)


def read_raw_sentiment(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, schemas.RAW_SENTIMENT)


def read_raw_trades(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, schemas.RAW_TRADES)


def append_trades(ticks: DataFrame, table_path: str) -> None:
    """Append ticks to the raw tick table as they are, under the day of their trade time."""
    (
        ticks.select(*schemas.RAW_TRADE_COLUMNS, F.substring("trade_time_utc", 1, 10).alias("load_dt"))
        .hint("rebalance", "load_dt")
        .write.mode("append")
        .partitionBy("load_dt")
        .parquet(table_path)
    )


def read_trade_days(spark: SparkSession, table_path: str, days: Sequence[str | None]) -> DataFrame:
    """Raw ticks of the given days (``yyyy-MM-dd``; None for ticks without a time); other days' folders are not touched."""
    stored = _with_keys(schemas.RAW_TRADES, TRADE_PARTITIONS)
    return read_partitions(spark, table_path, stored, TRADE_PARTITIONS, [(d,) for d in days]).select(*schemas.RAW_TRADE_COLUMNS)


def warn_missing_pairs(audit: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """Requested pairs with no landed rows: a warning, the others still load.
    One row per requested pair at most, so callers may collect it."""
    wanted = audit.sparkSession.createDataFrame([(p.strip().upper(),) for p in pairs], "load_symbol string")
    return wanted.join(audit.select("load_symbol").distinct(), ["load_symbol"], "left_anti").select(
        F.col("load_symbol").alias("symbol"), F.lit("no landed rows").alias("warning")
    )


def with_empty_pair_days(audit: DataFrame, requested: DataFrame) -> DataFrame:
    """Add the ``requested`` pair-days without landed rows to a tick load's audit, as ``empty``."""
    missing = requested.join(audit, TRADE_LOAD_KEYS, "left_anti")
    zero = F.lit(0).cast("bigint")
    return audit.unionByName(
        missing.select(*TRADE_LOAD_KEYS, F.lit("empty").alias("status"), zero.alias("landed_rows"), zero.alias("loaded_rows"))
    )


def load_audit(
    requested_days: DataFrame, landed_counts: DataFrame, existing_days: DataFrame, source: str
) -> DataFrame:
    """Per requested day: ``loaded``, ``skipped`` (the table already had the
    day) or ``empty`` (nothing landed, an error), with row counts.

    ``requested_days`` has ``dt``; ``landed_counts`` has ``dt`` and
    ``landed_rows``; ``existing_days`` has ``dt``.
    """
    present = existing_days.select("dt").distinct().withColumn("present", F.lit(True))
    j = requested_days.join(landed_counts, ["dt"], "left").join(present, ["dt"], "left")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("present"), F.lit("skipped"))
        .when(landed_rows == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return j.select(
        F.lit(source).alias("source"),
        "dt",
        status.alias("status"),
        landed_rows.alias("landed_rows"),
        F.when(status == "loaded", landed_rows).otherwise(F.lit(0).cast("bigint")).alias("loaded_rows"),
    )


def raise_on_empty(audit: DataFrame) -> None:
    """Fail after the audit is written when any requested day was empty."""
    empty = audit.where(F.col("status") == "empty").limit(1).count()
    if empty:
        raise LoadError("a requested day had no landed rows; see the load audit")


def trades_merge_keep_last(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new ticks into stored ticks: one row per (trimmed upper-cased
    pair, trade id); the new side beats the stored one, then the latest
    ``ingested_at``, the greatest price (NaN greatest, null least), the
    greatest quantity.  Identical rows collapse; re-merging changes nothing.
    """
    def side(df: DataFrame, rank: int) -> DataFrame:
        return df.where(F.col("trade_id").isNotNull()).select(
            F.lit(rank).alias("side"),
            *[F.upper(F.trim("symbol")).alias("symbol") if c == "symbol" else F.col(c) for c in schemas.RAW_TRADE_COLUMNS],
        )
    both = side(stored, 0).unionByName(side(new, 1))
    kept = latest_per_key(both, ["symbol", "trade_id"], ["side", "ingested_at", "price", "quantity"])
    return kept.select(*schemas.RAW_TRADE_COLUMNS)


def dedup_ticks(landed: DataFrame) -> DataFrame:
    """One row per (trimmed upper-cased pair, trade id) among rows with an
    id: the latest ``ingested_at``, then the greatest price, then quantity."""
    t = landed.where(F.col("trade_id").isNotNull()).withColumn("symbol", F.upper(F.trim("symbol")))
    kept = latest_per_key(t, ["symbol", "trade_id"], ["ingested_at", "price", "quantity"])
    return kept.select(*schemas.RAW_TRADE_COLUMNS)


def raw_trades_rebuild(spark: SparkSession, landed: DataFrame, table_path: str) -> int:
    """Overwrite the raw tick table with the deduplicated landed log.

    Returns the number of rows left out for a null trade id, counted by an
    observation on the same pass that writes the table.
    """
    obs = Observation("null_trade_ids")
    observed = landed.observe(obs, F.count_if(F.col("trade_id").isNull()).alias("dropped"))
    kept = dedup_ticks(observed)
    (
        kept.withColumn("load_dt", F.substring("trade_time_utc", 1, 10))
        .hint("rebalance", "load_dt")
        .write.mode("overwrite")
        .partitionBy("load_dt")
        .parquet(table_path)
    )
    return int(obs.get.get("dropped", 0))
