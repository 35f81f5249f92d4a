"""Decoding, validation and normalisation of exchange trade messages.

A message is JSON text, either ``{"stream": ..., "data": {...}}`` or the
bare trade object.  Trade keys: ``t`` trade id, ``s`` pair, ``p`` price and
``q`` quantity (decimal text), ``T`` trade time (epoch ms), ``m``
buyer-is-maker.  Keys differing only by case (``e``/``E``, ``m``/``M``)
are distinct fields.  One parse per message feeds every output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions import epoch_ms_to_iso, instant_to_iso6, is_finite_number_text
from tickmart.functions import jsonvar as J

# Trading pairs kept by default.
DEFAULT_PAIRS = ("BTCUSDT", "ETHUSDT", "SOLUSDT")

# Keys every trade object must carry.
REQUIRED_KEYS = ("t", "s", "p", "q", "T", "m")

# Column holding the JSON type of each required key; Spark column names are
# case-insensitive, so ``t`` and ``T`` need different names.
KIND_COLUMNS = {
    "t": "kind_trade_id",
    "s": "kind_symbol",
    "p": "kind_price",
    "q": "kind_quantity",
    "T": "kind_time",
    "m": "kind_maker",
}

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("not_json", "not_object", "missing_field", "bad_type", "bad_number")

TICK_COLUMNS = [
    "seq",
    "trade_id",
    "symbol",
    "price",
    "quantity",
    "quote_qty",
    "trade_time_ms",
    "trade_time_utc",
    "is_buyer_maker",
    "ingested_at",
]


def _trade_object(v: Column) -> Column:
    """The ``data`` member when present (even if JSON null), else the message."""
    data = J.member(v, "data")
    return F.when(J.kind(v) == "OBJECT", F.coalesce(data, v))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with the parsed trade object ``trade`` (variant) and the
    JSON type of each required key (see ``KIND_COLUMNS``)."""
    parsed = messages.select("seq", "received_at", "value", J.parse_json(F.col("value")).alias("msg"))
    with_trade = parsed.select("*", _trade_object(F.col("msg")).alias("trade"))
    kinds = [J.kind(J.member(F.col("trade"), k)).alias(KIND_COLUMNS[k]) for k in REQUIRED_KEYS]
    return J.parse_once(with_trade.select("*", J.kind(F.col("trade")).alias("kind_trade"), *kinds))


def _reason(df: DataFrame) -> Column:
    trade = F.col("trade")
    def k(key: str) -> Column:
        return F.col(KIND_COLUMNS[key])
    missing = None
    for key in REQUIRED_KEYS:
        cond = k(key).isNull() | (k(key) == "VOID")
        missing = cond if missing is None else missing | cond
    bad_type = (
        ~k("t").isin(*J.INTEGER_KINDS)
        | ~k("T").isin(*J.INTEGER_KINDS)
        | (k("s") != "STRING")
        | (k("m") != "BOOLEAN")
    )
    # the feed sends decimals as text; a JSON number has already lost digits
    not_text = (k("p") != "STRING") | (k("q") != "STRING")
    bad_number = not_text | ~is_finite_number_text(J.text(trade, "p")) | ~is_finite_number_text(J.text(trade, "q"))
    return (
        F.when(F.col("msg").isNull(), F.lit("not_json"))
        .when(F.coalesce(F.col("kind_trade"), F.lit("")) != "OBJECT", F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_number, F.lit("bad_number"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages with ``reason`` (null when valid): the first failing
    rule among not_json, not_object, missing_field, bad_type, bad_number."""
    p = parse_messages(messages)
    return J.parse_once(p.withColumn("reason", _reason(p)))


def trades_decode(messages: DataFrame) -> DataFrame:
    """The trade fields of every message as sent, unvalidated: text of
    ``t, s, p, q, T`` and ``m`` when it is a boolean."""
    p = parse_messages(messages)
    trade = F.col("trade")
    return p.select(
        "seq",
        "received_at",
        J.text(trade, "t").alias("trade_id_raw"),
        J.text(trade, "s").alias("symbol_raw"),
        J.text(trade, "p").alias("price_raw"),
        J.text(trade, "q").alias("qty_raw"),
        J.text(trade, "T").alias("time_raw"),
        F.when(F.col(KIND_COLUMNS["m"]) == "BOOLEAN", J.typed(trade, "m", "boolean")).alias("maker"),
    )


def trades_malformed_split(messages: DataFrame) -> DataFrame:
    """One row per message: ``valid`` and the reject ``reason``."""
    c = classify_messages(messages)
    return c.select("seq", F.col("reason").isNull().alias("valid"), "reason")


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Rejected messages with their text and reason, for the reject output."""
    return classified.where(F.col("reason").isNotNull()).select("seq", "received_at", "value", "reason")


def ticks_from_classified(classified: DataFrame) -> DataFrame:
    """Typed ticks of the valid messages; the pair is kept as sent."""
    trade = F.col("trade")
    price = J.text(trade, "p").try_cast("double")
    qty = J.text(trade, "q").try_cast("double")
    ms = J.typed(trade, "T", "bigint")
    return classified.where(F.col("reason").isNull()).select(
        "seq",
        J.typed(trade, "t", "bigint").alias("trade_id"),
        J.typed(trade, "s", "string").alias("symbol"),
        price.alias("price"),
        qty.alias("quantity"),
        (price * qty).alias("quote_qty"),
        ms.alias("trade_time_ms"),
        epoch_ms_to_iso(ms).alias("trade_time_utc"),
        J.typed(trade, "m", "boolean").alias("is_buyer_maker"),
        instant_to_iso6("received_at").alias("ingested_at"),
    )


def trades_normalize(messages: DataFrame) -> DataFrame:
    """Typed ticks of every valid message, replays included."""
    return ticks_from_classified(classify_messages(messages))


def normalize_pair(symbol: Column) -> Column:
    return F.upper(F.trim(symbol))


def keep_pairs(ticks: DataFrame, pairs: Sequence[str] = DEFAULT_PAIRS) -> DataFrame:
    """Ticks of the configured pairs, pair trimmed and upper-cased on both
    sides of the comparison."""
    wanted = sorted({p.strip().upper() for p in pairs})
    return ticks.withColumn("symbol", normalize_pair(F.col("symbol"))).where(F.col("symbol").isin(wanted))


def trades_symbol_filter(messages: DataFrame, pairs: Sequence[str] = DEFAULT_PAIRS) -> DataFrame:
    """Valid ticks of the configured pairs: seq, pair and trade id."""
    return keep_pairs(trades_normalize(messages), pairs).select("seq", "symbol", "trade_id")


def trade_reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    c = classify_messages(messages)
    return (
        c.where(F.col("reason").isNotNull())
        .groupBy(F.to_date("received_at").alias("received_date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
