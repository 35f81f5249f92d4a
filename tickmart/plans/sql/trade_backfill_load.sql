-- Every landed tick row, loaded into an empty raw tick table.
SELECT trade_id, symbol, price, quantity, quote_qty, trade_time_ms, trade_time_utc, is_buyer_maker, ingested_at FROM trade_ticks
