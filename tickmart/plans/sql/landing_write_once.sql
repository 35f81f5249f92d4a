-- The earliest capture of each run date.
SELECT run_date, arg_min(payload_id, (captured_at, payload_id)) AS payload_id,
       min(captured_at) AT TIME ZONE 'UTC' AS captured_at
FROM market_payloads GROUP BY run_date
