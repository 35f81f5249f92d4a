-- Load decision per source and requested day into empty raw tables.
WITH days AS (
    SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS dt
    FROM range(DATE '2023-12-29', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
landed AS (
    SELECT 'markets' AS source, ingested_date AS dt, count(*) AS n FROM market_snapshots GROUP BY 2
    UNION ALL
    SELECT 'sentiment', score_date, count(*) FROM sentiment_readings GROUP BY 2
),
grid AS (SELECT s.source, d.dt FROM days d, (VALUES ('markets'), ('sentiment')) AS s(source))
SELECT g.source, g.dt,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(l.n, 0) AS landed_rows, coalesce(l.n, 0) AS loaded_rows
FROM grid g LEFT JOIN landed l ON l.source = g.source AND l.dt = g.dt
