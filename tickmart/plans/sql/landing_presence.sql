-- Landed ticks per wanted pair and date of 2024.
WITH days AS (
    SELECT CAST(d AS DATE) AS dt FROM range(DATE '2024-01-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
grid AS (SELECT p.symbol, d.dt FROM days d, (VALUES ('BTCUSDT'), ('ETHUSDT'), ('SOLUSDT')) AS p(symbol)),
counts AS (
    SELECT upper(trim(symbol)) AS symbol, TRY_CAST(substr(trade_time_utc, 1, 10) AS DATE) AS dt, count(*) AS n
    FROM trade_ticks GROUP BY 1, 2
),
per_pair AS (
    SELECT g.symbol, g.dt, coalesce(c.n, 0) AS row_count
    FROM grid g LEFT JOIN counts c ON c.symbol = g.symbol AND c.dt = g.dt
)
SELECT symbol, dt, row_count > 0 AS present, row_count,
       bool_or(row_count > 0) OVER (PARTITION BY dt) AS any_present
FROM per_pair
