-- Per pair-day rows, rows landed over an hour late, and the greatest delay.
WITH t AS (
    SELECT upper(trim(symbol)) AS symbol, TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS trade_date,
           (epoch_us(TRY_CAST(ingested_at AS TIMESTAMPTZ)) - epoch_us(TRY_CAST(trade_time_utc AS TIMESTAMPTZ))) / 1e6 AS delay
    FROM trade_ticks
)
SELECT symbol, trade_date, count(*) AS row_count, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds
FROM t GROUP BY symbol, trade_date
