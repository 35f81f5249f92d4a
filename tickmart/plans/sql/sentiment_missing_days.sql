-- Calendar days without staged sentiment.
WITH stg_sentiment_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY score_date
        ORDER BY ingested_at DESC NULLS LAST, score DESC NULLS LAST, classification DESC NULLS LAST
    ) AS rn
    FROM sentiment_readings
    WHERE score_date IS NOT NULL AND score IS NOT NULL
),
stg_sentiment AS (
    SELECT TRY_CAST(score_date AS DATE) AS score_date, CAST(score AS INTEGER) AS score, classification, ingested_at
    FROM stg_sentiment_ranked WHERE rn = 1
),
calendar AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM range(DATE '2024-01-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
)
SELECT full_date AS missing_date FROM calendar WHERE full_date NOT IN (SELECT score_date FROM stg_sentiment WHERE score_date IS NOT NULL)
