-- ISO text of every landed tick's epoch-millisecond time.
SELECT trade_id, symbol, trade_time_ms,
       CASE WHEN trade_time_ms IS NOT NULL THEN
           strftime(make_timestamp(trade_time_ms * 1000), '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN trade_time_ms % 1000 <> 0
                   THEN '.' || lpad(CAST(trade_time_ms % 1000 AS VARCHAR), 3, '0') || '000' ELSE '' END
           || '+00:00'
       END AS iso_text
FROM trade_ticks
