-- recent_mood_summary: reference result over the landed tables (DuckDB dialect).
WITH r AS (SELECT * FROM scored_posts ORDER BY doc_id DESC LIMIT 200)
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, count(*) AS n_posts, avg(score) AS avg_sentiment, CASE WHEN avg(score) IS NULL THEN NULL WHEN avg(score) > 0 THEN 'bullish' ELSE 'bearish' END AS signal
FROM r
