-- Top 20 coins of each run date's earliest usable USD capture, as raw market rows.
WITH payloads AS (
    SELECT payload_id, run_date, captured_at, vs_currency,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY' THEN CAST(body AS JSON) END AS arr
    FROM market_payloads
),
elements AS (
    SELECT p.payload_id, p.run_date, p.captured_at, p.vs_currency, CAST(je.key AS INTEGER) AS pos, je.value AS e
    FROM payloads p, json_each(p.arr) AS je
    WHERE p.arr IS NOT NULL
),
coins AS (
    SELECT payload_id, run_date, captured_at, vs_currency, pos,
           json_extract_string(e, '$.id') AS id,
           json_extract_string(e, '$.symbol') AS symbol,
           json_extract_string(e, '$.name') AS name,
           TRY_CAST(json_extract_string(e, '$.current_price') AS DOUBLE) AS current_price,
           CAST(round(TRY_CAST(json_extract_string(e, '$.market_cap') AS DOUBLE)) AS BIGINT) AS market_cap,
           CAST(round(TRY_CAST(json_extract_string(e, '$.market_cap_rank') AS DOUBLE)) AS INTEGER) AS market_cap_rank,
           CAST(round(TRY_CAST(json_extract_string(e, '$.total_volume') AS DOUBLE)) AS BIGINT) AS total_volume,
           TRY_CAST(json_extract_string(e, '$.high_24h') AS DOUBLE) AS high_24h,
           TRY_CAST(json_extract_string(e, '$.low_24h') AS DOUBLE) AS low_24h,
           TRY_CAST(json_extract_string(e, '$.price_change_24h') AS DOUBLE) AS price_change_24h,
           TRY_CAST(json_extract_string(e, '$.price_change_percentage_24h') AS DOUBLE) AS price_change_percentage_24h,
           TRY_CAST(json_extract_string(e, '$.circulating_supply') AS DOUBLE) AS circulating_supply,
           TRY_CAST(json_extract_string(e, '$.total_supply') AS DOUBLE) AS total_supply,
           json_extract_string(e, '$.last_updated') AS last_updated
    FROM elements
),
payload_flags AS (
    SELECT p.payload_id, p.run_date, p.captured_at, p.vs_currency, p.arr IS NOT NULL AS is_array,
           coalesce(count(c.pos), 0) AS n,
           coalesce(count(c.pos) FILTER (WHERE c.id IS NULL OR c.symbol IS NULL OR c.name IS NULL), 0) AS incomplete
    FROM payloads p LEFT JOIN coins c ON c.payload_id = p.payload_id
    GROUP BY 1, 2, 3, 4, 5
),
winners AS (
    SELECT run_date, arg_min(payload_id, (captured_at, payload_id)) AS payload_id
    FROM payload_flags WHERE vs_currency = 'usd' AND is_array AND n > 0 AND incomplete = 0
    GROUP BY run_date
),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.payload_id
                                   ORDER BY TRY_CAST(json_extract_string(e.e, '$.market_cap') AS DOUBLE) DESC NULLS LAST, c.id) AS rk
    FROM coins c JOIN winners w ON w.payload_id = c.payload_id
    JOIN elements e ON e.payload_id = c.payload_id AND e.pos = c.pos
)
SELECT id AS coin_id, upper(symbol) AS symbol, name, current_price AS current_price_usd, market_cap AS market_cap_usd,
       market_cap_rank, total_volume AS total_volume_usd, high_24h AS high_24h_usd, low_24h AS low_24h_usd,
       price_change_24h, price_change_percentage_24h AS price_change_pct_24h, circulating_supply, total_supply,
       last_updated, run_date AS ingested_date,
       strftime(captured_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at
FROM ranked WHERE rk <= 20
