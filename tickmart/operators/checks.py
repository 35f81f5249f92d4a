"""Data-quality checks.  Each returns the offending rows; none means a pass.

Null checks over several columns make one pass: each row expands into one
entry per null column, so a table is scanned once for all its columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.bars import daily_bars_with_flags
from tickmart.operators.metrics import mapped_bars

# The five labels the market-mood index publishes.
ACCEPTED_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")

# Columns of the staged snapshots declared not null.
STG_MARKETS_NOT_NULL = ("coin_id", "symbol", "market_date", "current_price_usd", "market_cap_usd")

# Relative slack when testing VWAP against the day's range.
VWAP_TOLERANCE = 1e-9


def null_cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per input row and listed column whose value is null:
    the key columns and ``column_name``."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(*keys, F.explode(F.array_compact(flags)).alias("column_name"))
    )


def check_not_null(stg_markets: DataFrame, columns: Sequence[str] = STG_MARKETS_NOT_NULL) -> DataFrame:
    """Staged snapshot coin-days with nulls in declared columns."""
    return null_cells(stg_markets, ["coin_id", "market_date"], columns)


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null value tuples occurring more than once, with ``occurrences``.
    Nulls never count as repeats."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return (
        df.where(cond)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(stg_trades: DataFrame) -> DataFrame:
    """Tick identities (pair, trade id) staged more than once.  The same id
    under different pairs is not a repeat: ids are numbered per pair."""
    return repeated_values(stg_trades, ["symbol", "trade_id"])


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str] = ACCEPTED_LABELS) -> DataFrame:
    """Rows whose non-null value is not in the accepted list (exact match)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))


def check_accepted_values(stg_sentiment: DataFrame) -> DataFrame:
    """Staged sentiment days with a label outside the five accepted ones."""
    return unaccepted_values(stg_sentiment, "classification").select("score_date", "classification")


def orphan_keys(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows with non-null keys that have no parent row."""
    cond = None
    for c in on:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    p = parent.select(*[F.col(pc).alias(cc) for cc, pc in on.items()]).distinct()
    return child.where(cond).join(p, list(on), "left_anti")


def check_relationships(
    stg_trades: DataFrame, stg_markets: DataFrame, pair_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Mapped pair-days with ticks but no staged snapshot of that coin and
    day: the bars the coin metrics silently lose."""
    days = stg_trades.select("symbol", "trade_date").distinct()
    children = mapped_bars(days, pair_map).select("coin_id", F.col("market_date").alias("trade_date"))
    return orphan_keys(children, stg_markets, {"coin_id": "coin_id", "trade_date": "market_date"})


def ohlc_sanity_check(stg_trades: DataFrame) -> DataFrame:
    """Daily bars that break price laws, one row per bar and broken rule.

    A bar holding a NaN price reports only ``nan_price``, since NaN makes
    every comparison meaningless.
    """
    bars = daily_bars_with_flags(stg_trades)
    lo, hi, o, c, v = (F.col(x) for x in ("low_price", "high_price", "open_price", "close_price", "vwap"))
    rules = F.when(
        F.col("has_nan"), F.array(F.lit("nan_price"))
    ).otherwise(
        F.array_compact(
            F.array(
                F.when(lo > F.least(o, c), F.lit("low_gt_open_or_close")),
                F.when(hi < F.greatest(o, c), F.lit("high_lt_open_or_close")),
                F.when(
                    v.isNotNull()
                    & (((lo - v) > F.lit(VWAP_TOLERANCE) * F.abs(lo)) | ((v - hi) > F.lit(VWAP_TOLERANCE) * F.abs(hi))),
                    F.lit("vwap_outside"),
                ),
            )
        )
    )
    return bars.select("symbol", "trade_date", F.explode(rules).alias("rule"))
