-- One row per tick identity: latest arrival, then greatest price and quantity.
SELECT trade_id, symbol, price, quantity, quote_qty, trade_time_ms, trade_time_utc, is_buyer_maker, ingested_at FROM (
    SELECT trade_id, upper(trim(symbol)) AS symbol, price, quantity, quote_qty, trade_time_ms, trade_time_utc, is_buyer_maker, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), trade_id
                              ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
                                       quote_qty DESC NULLS LAST, trade_time_ms DESC NULLS LAST,
                                       trade_time_utc DESC NULLS LAST, is_buyer_maker DESC NULLS LAST) AS rn
    FROM trade_ticks WHERE trade_id IS NOT NULL
) WHERE rn = 1
