-- Distinct ticks and valid messages per pair and trade hour.
WITH parsed AS (
    SELECT seq, received_at, value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS msg
    FROM trade_messages
),
with_trade AS (
    SELECT *, CASE WHEN json_type(msg) = 'OBJECT'
                   THEN CASE WHEN json_exists(msg, '$.data') THEN json_extract(msg, '$.data') ELSE msg END
              END AS tr
    FROM parsed
),
classified AS (
    SELECT *,
        CASE
            WHEN msg IS NULL THEN 'not_json'
            WHEN coalesce(json_type(tr), '') <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(tr, '$.t'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.s'), 'NULL') = 'NULL'
              OR coalesce(json_type(tr, '$.p'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.q'), 'NULL') = 'NULL'
              OR coalesce(json_type(tr, '$.T'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.m'), 'NULL') = 'NULL'
                THEN 'missing_field'
            WHEN json_type(tr, '$.t') NOT IN ('BIGINT', 'UBIGINT') OR json_type(tr, '$.T') NOT IN ('BIGINT', 'UBIGINT')
              OR json_type(tr, '$.s') <> 'VARCHAR' OR json_type(tr, '$.m') <> 'BOOLEAN'
                THEN 'bad_type'
            WHEN NOT regexp_full_match(json_extract_string(tr, '$.p'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR NOT regexp_full_match(json_extract_string(tr, '$.q'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR NOT isfinite(TRY_CAST(json_extract_string(tr, '$.p') AS DOUBLE))
              OR NOT isfinite(TRY_CAST(json_extract_string(tr, '$.q') AS DOUBLE))
                THEN 'bad_number'
        END AS reason
    FROM with_trade
),
ticks AS (
    SELECT seq,
           CAST(json_extract_string(tr, '$.t') AS BIGINT) AS trade_id,
           json_extract_string(tr, '$.s') AS symbol,
           CAST(json_extract_string(tr, '$.p') AS DOUBLE) AS price,
           CAST(json_extract_string(tr, '$.q') AS DOUBLE) AS quantity,
           CAST(json_extract_string(tr, '$.p') AS DOUBLE) * CAST(json_extract_string(tr, '$.q') AS DOUBLE) AS quote_qty,
           CAST(json_extract_string(tr, '$.T') AS BIGINT) AS trade_time_ms,
           strftime(make_timestamp(CAST(json_extract_string(tr, '$.T') AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S')
             || CASE WHEN CAST(json_extract_string(tr, '$.T') AS BIGINT) % 1000 <> 0
                     THEN '.' || lpad(CAST(CAST(json_extract_string(tr, '$.T') AS BIGINT) % 1000 AS VARCHAR), 3, '0') || '000'
                     ELSE '' END
             || '+00:00' AS trade_time_utc,
           CAST(json_extract(tr, '$.m') AS BOOLEAN) AS is_buyer_maker,
           strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at
    FROM classified WHERE reason IS NULL
)
SELECT upper(trim(symbol)) AS symbol, date_trunc('hour', make_timestamp(trade_time_ms * 1000)) AS hour_start,
       count(DISTINCT trade_id) AS ticks, count(*) AS messages
FROM ticks GROUP BY 1, 2
