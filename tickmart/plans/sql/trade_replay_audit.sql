-- Tick identities landed more than once, with the winning copy's price.
SELECT upper(trim(symbol)) AS symbol, trade_id, count(*) AS copies, count(DISTINCT price) AS distinct_prices,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       (array_agg(price ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST))[1] AS kept_price
FROM trade_ticks WHERE trade_id IS NOT NULL
GROUP BY upper(trim(symbol)), trade_id HAVING count(*) >= 2
