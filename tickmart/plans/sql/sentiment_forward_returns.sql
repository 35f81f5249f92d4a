WITH closes AS (
    SELECT upper(symbol) AS symbol, CAST(left(trade_time_utc, 10) AS DATE) AS day,
           max({'at': left(trade_time_utc, 19), 'id': trade_id, 'price': price}).price AS close_price
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND price > 0 AND symbol IS NOT NULL
    GROUP BY ALL
), moods AS (
    SELECT CAST(score_date AS DATE) AS day, max_by(classification, ingested_at) AS classification
    FROM (SELECT score_date, ingested_at, max(classification) AS classification
          FROM (SELECT *, max(score) OVER (PARTITION BY score_date, ingested_at) AS top FROM sentiment_readings
                WHERE score_date IS NOT NULL AND score IS NOT NULL)
          WHERE score = top GROUP BY ALL)
    GROUP BY ALL
), moves AS (
    SELECT a.symbol, m.classification, 100 * (b.close_price / a.close_price - 1) AS move
    FROM closes a
    JOIN closes b ON b.symbol = a.symbol AND b.day = a.day + 1
    JOIN moods m ON m.day = a.day
    WHERE m.classification IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
      AND NOT isnan(a.close_price) AND NOT isnan(b.close_price)
)
SELECT symbol, classification, count(*) AS days, count(*) FILTER (move > 0) AS up_days,
       avg(move) AS mean_return_pct, min(move) AS min_return_pct, max(move) AS max_return_pct
FROM moves GROUP BY symbol, classification
