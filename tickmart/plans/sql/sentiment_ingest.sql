-- Each run date's reading from its earliest usable capture.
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
    SELECT r.payload_id, r.run_date, r.captured_at, arg_min(r.value, r.pos) AS value,
           arg_min(r.value_classification, r.pos) AS label, arg_min(r.ts, r.pos) AS ts
    FROM records r
    WHERE strftime(to_timestamp(TRY_CAST(r.ts AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d') = r.run_date
    GROUP BY 1, 2, 3
),
winners AS (
    SELECT run_date, arg_min(payload_id, (captured_at, payload_id)) AS payload_id FROM hits GROUP BY run_date
)
SELECT h.run_date AS score_date, TRY_CAST(h.value AS INTEGER) AS score, h.label AS classification,
       strftime(to_timestamp(TRY_CAST(h.ts AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS timestamp_utc,
       strftime(h.captured_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at
FROM hits h JOIN winners w ON w.payload_id = h.payload_id
