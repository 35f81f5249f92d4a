-- Calendar parts of every staged snapshot date.
WITH stg_markets_ranked AS (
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
)
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(weekofyear(full_date) AS INTEGER) AS week,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT market_date AS full_date FROM stg_markets WHERE market_date IS NOT NULL)
