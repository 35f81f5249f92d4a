-- Staged ticks: id and positive price, pair upper-cased, time and date cut from the text.
WITH stg_trades AS (
    SELECT trade_id, upper(symbol) AS symbol, price, quantity, quote_qty,
           TRY_CAST(substr(trade_time_utc, 1, 19) AS TIMESTAMP) AS trade_time_utc,
           TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS trade_date,
           is_buyer_maker
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND price IS NOT NULL AND price > 0
)
SELECT * FROM stg_trades
