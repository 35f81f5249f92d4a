-- Staged sentiment days with an unaccepted label.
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
)
SELECT score_date, classification FROM stg_sentiment
WHERE classification IS NOT NULL
  AND classification NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
