-- Tick identities staged more than once.
WITH stg_trades AS (
    SELECT trade_id, upper(symbol) AS symbol, price, quantity, quote_qty,
           TRY_CAST(substr(trade_time_utc, 1, 19) AS TIMESTAMP) AS trade_time_utc,
           TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS trade_date,
           is_buyer_maker
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND price IS NOT NULL AND price > 0
)
SELECT symbol, trade_id, count(*) AS occurrences FROM stg_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id HAVING count(*) > 1
