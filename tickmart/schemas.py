"""Fixed schemas of the captured feeds, landed tables and raw tables.

Every read and write uses one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(spec: str) -> StructType:
    """A nullable ``StructType`` from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Raw market table: one row per coin per snapshot capture.
RAW_MARKETS = struct(
    "coin_id string, symbol string, name string, current_price_usd double, "
    "market_cap_usd bigint, market_cap_rank int, total_volume_usd bigint, "
    "high_24h_usd double, low_24h_usd double, price_change_24h double, "
    "price_change_pct_24h double, circulating_supply double, total_supply double, "
    "last_updated string, ingested_date string, ingested_at string"
)

# Raw sentiment table: one row per day and ingest.
RAW_SENTIMENT = struct(
    "score_date string, score int, classification string, timestamp_utc string, ingested_at string"
)

# Raw tick table: one row per received trade copy.
RAW_TRADES = struct(
    "trade_id bigint, symbol string, price double, quantity double, quote_qty double, "
    "trade_time_ms bigint, trade_time_utc string, is_buyer_maker boolean, ingested_at string"
)

# Captured exchange stream messages.
TRADE_MESSAGES = struct("seq bigint, received_at timestamp, value string")

# Captured market API responses.
MARKET_PAYLOADS = struct(
    "payload_id bigint, run_date string, captured_at timestamp, vs_currency string, "
    "coins_limit int, body string"
)

# Captured market-mood index responses.
SENTIMENT_PAYLOADS = struct("payload_id bigint, run_date string, captured_at timestamp, body string")

# A decoded tick with its arrival sequence number.
SEQ_TICKS = StructType([StructField("seq", LongType(), True), *RAW_TRADES.fields])

# Column names of the raw tables, in their fixed order.
RAW_TRADE_COLUMNS = [f.name for f in RAW_TRADES.fields]
RAW_MARKET_COLUMNS = [f.name for f in RAW_MARKETS.fields]
RAW_SENTIMENT_COLUMNS = [f.name for f in RAW_SENTIMENT.fields]
