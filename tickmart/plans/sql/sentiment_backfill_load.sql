-- Every landed sentiment row with a load day.
SELECT score_date, score, classification, timestamp_utc, ingested_at FROM sentiment_readings WHERE score_date IS NOT NULL
