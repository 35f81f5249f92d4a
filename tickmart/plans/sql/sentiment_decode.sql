-- Data records of every envelope without an error.
WITH envelopes AS (
    SELECT payload_id, run_date, captured_at,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS env
    FROM sentiment_payloads
),
status AS (
    SELECT *, CASE WHEN env IS NULL THEN 'unparsable'
                   WHEN coalesce(json_extract_string(env, '$.metadata.error'), '') <> '' THEN 'error'
                   ELSE 'ok' END AS status
    FROM envelopes
),
records AS (
    SELECT s.payload_id, s.run_date, s.captured_at, CAST(je.key AS INTEGER) AS pos,
           json_extract_string(je.value, '$.value') AS value,
           json_extract_string(je.value, '$.value_classification') AS value_classification,
           json_extract_string(je.value, '$.timestamp') AS ts
    FROM status s, json_each(json_extract(s.env, '$.data')) AS je
    WHERE s.status = 'ok' AND json_type(s.env, '$.data') = 'ARRAY'
)
SELECT payload_id, run_date, pos, value, value_classification, ts AS timestamp FROM records
