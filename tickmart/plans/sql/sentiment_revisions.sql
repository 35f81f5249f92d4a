-- Sentiment days whose score changed between ingests.
SELECT TRY_CAST(score_date AS DATE) AS score_date, count(DISTINCT score) AS versions,
       CAST((array_agg(score ORDER BY ingested_at ASC NULLS FIRST, score ASC))[1] AS INTEGER) AS first_score,
       CAST((array_agg(score ORDER BY ingested_at DESC NULLS LAST, score DESC))[1] AS INTEGER) AS final_score
FROM sentiment_readings WHERE score_date IS NOT NULL AND score IS NOT NULL
GROUP BY score_date HAVING count(DISTINCT score) >= 2
