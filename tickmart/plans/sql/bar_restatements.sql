WITH ticks AS (
    SELECT upper(symbol) AS symbol, CAST(left(trade_time_utc, 10) AS DATE) AS day, price, quote_qty,
           {'at': left(trade_time_utc, 19), 'id': trade_id, 'price': price} AS tick,
           CAST(ingested_at AS TIMESTAMPTZ) >= CAST(CAST(left(trade_time_utc, 10) AS DATE) + INTERVAL 27 HOUR AS TIMESTAMPTZ) AS late
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND price > 0 AND symbol IS NOT NULL
), versions AS (
    SELECT symbol, day, count(*) FILTER (late) AS late_ticks,
           min(tick) FILTER (NOT late) AS po, max(price) FILTER (NOT late) AS ph, min(price) FILTER (NOT late) AS pl,
           max(tick) FILTER (NOT late) AS pc, sum(quote_qty) FILTER (NOT late) AS pv,
           min(tick) AS fo, max(price) AS fh, min(price) AS fl, max(tick) AS fc, sum(quote_qty) AS fv
    FROM ticks GROUP BY symbol, day
)
SELECT symbol, day AS trade_date, late_ticks,
       po.price AS published_open, ph AS published_high, pl AS published_low, pc.price AS published_close, pv AS published_volume_usd,
       fo.price AS final_open, fh AS final_high, fl AS final_low, fc.price AS final_close, fv AS final_volume_usd,
       (po.price, ph, pl, pc.price) IS DISTINCT FROM (fo.price, fh, fl, fc.price) AS prices_changed
FROM versions WHERE late_ticks > 0
