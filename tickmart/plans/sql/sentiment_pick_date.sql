-- The record dated on each capture's run date.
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
),
hits AS (
    SELECT payload_id, arg_min(pos, pos) AS picked_pos, arg_min(value, pos) AS value, arg_min(value_classification, pos) AS label
    FROM records
    WHERE strftime(to_timestamp(TRY_CAST(ts AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d') = run_date
    GROUP BY payload_id
)
SELECT s.payload_id, s.run_date,
       CASE WHEN s.status <> 'ok' THEN 'error' WHEN h.payload_id IS NOT NULL THEN 'picked' ELSE 'missing' END AS status,
       CAST(h.picked_pos AS INTEGER) AS picked_pos, TRY_CAST(h.value AS INTEGER) AS score, h.label AS classification
FROM status s LEFT JOIN hits h ON h.payload_id = s.payload_id
