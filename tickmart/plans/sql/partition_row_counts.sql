-- Raw tick rows per pair and trade date.
SELECT upper(symbol) AS symbol, substr(trade_time_utc, 1, 10) AS dt, count(*) AS row_count
FROM trade_ticks GROUP BY 1, 2
