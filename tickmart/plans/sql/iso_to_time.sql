-- Trade second and date cut from every landed tick's ISO text.
SELECT trade_id, symbol, trade_time_utc,
       TRY_CAST(substr(trade_time_utc, 1, 19) AS TIMESTAMP) AS trade_second,
       TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS trade_date
FROM trade_ticks
