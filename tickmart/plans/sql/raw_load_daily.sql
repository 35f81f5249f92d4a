-- Load decision per landed snapshot and sentiment day into empty raw tables.
SELECT 'markets' AS source, ingested_date AS dt, 'loaded' AS status, count(*) AS landed_rows, count(*) AS loaded_rows
FROM market_snapshots WHERE ingested_date IS NOT NULL GROUP BY ingested_date
UNION ALL
SELECT 'sentiment', score_date, 'loaded', count(*), count(*)
FROM sentiment_readings WHERE score_date IS NOT NULL GROUP BY score_date
