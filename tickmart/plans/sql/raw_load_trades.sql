-- Load decision per landed tick pair-day into an empty raw tick table.
SELECT upper(symbol) AS symbol, substr(trade_time_utc, 1, 10) AS dt, 'loaded' AS status,
       count(*) AS landed_rows, count(*) AS loaded_rows
FROM trade_ticks GROUP BY 1, 2
