-- Mapped tick days without a staged snapshot.
WITH stg_trades AS (
    SELECT trade_id, upper(symbol) AS symbol, price, quantity, quote_qty,
           TRY_CAST(substr(trade_time_utc, 1, 19) AS TIMESTAMP) AS trade_time_utc,
           TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS trade_date,
           is_buyer_maker
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND price IS NOT NULL AND price > 0
),
stg_markets_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id, ingested_date
        ORDER BY ingested_at DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, current_price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume_usd DESC NULLS LAST, high_24h_usd DESC NULLS LAST, low_24h_usd DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_pct_24h DESC NULLS LAST, circulating_supply DESC NULLS LAST, total_supply DESC NULLS LAST
    ) AS rn
    FROM market_snapshots
    WHERE coin_id IS NOT NULL AND current_price_usd IS NOT NULL AND ingested_date IS NOT NULL
),
stg_markets AS (
    SELECT coin_id, upper(symbol) AS symbol, name, current_price_usd, market_cap_usd, market_cap_rank,
           total_volume_usd, high_24h_usd, low_24h_usd, price_change_24h, price_change_pct_24h,
           circulating_supply, total_supply, TRY_CAST(ingested_date AS DATE) AS market_date, ingested_at
    FROM stg_markets_ranked WHERE rn = 1
),
pair_map AS (
    SELECT * FROM (VALUES ('BTCUSDT', 'bitcoin'), ('ETHUSDT', 'ethereum'), ('SOLUSDT', 'solana')) AS t(pair, coin_id)
)
SELECT DISTINCT m.coin_id, t.trade_date
FROM stg_trades t JOIN pair_map m ON t.symbol = m.pair
WHERE t.trade_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_markets s WHERE s.coin_id = m.coin_id AND s.market_date = t.trade_date)
