WITH quotes AS (
    SELECT coin_id, last_updated AS quoted_at, max(current_price_usd) AS snapshot_price,
           epoch_us(CAST(last_updated AS TIMESTAMPTZ)) AS us
    FROM market_snapshots
    WHERE coin_id IN ('bitcoin', 'ethereum', 'solana') AND last_updated IS NOT NULL AND current_price_usd IS NOT NULL
    GROUP BY ALL
), last_trades AS (
    SELECT q.coin_id, q.quoted_at,
           max({'ms': t.trade_time_ms, 'id': t.trade_id, 'landed': t.ingested_at, 'price': t.price}) AS last
    FROM quotes q
    JOIN trade_ticks t
      ON upper(trim(t.symbol)) = CASE q.coin_id WHEN 'bitcoin' THEN 'BTCUSDT' WHEN 'ethereum' THEN 'ETHUSDT' ELSE 'SOLUSDT' END
     AND t.trade_time_ms * 1000 <= q.us
    WHERE t.trade_id IS NOT NULL AND t.price > 0 AND NOT isnan(t.price)
    GROUP BY ALL
)
SELECT coin_id, quoted_at, snapshot_price, l.last.price AS tick_price,
       (us - l.last.ms * 1000) / 1e6 AS tick_age_seconds,
       CASE WHEN snapshot_price <> 0 THEN 100 * (l.last.price - snapshot_price) / snapshot_price END AS gap_pct
FROM quotes LEFT JOIN last_trades l USING (coin_id, quoted_at)
