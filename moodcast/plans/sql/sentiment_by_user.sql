-- sentiment_by_user: reference result over the landed tables (DuckDB dialect).
SELECT "user", count(*) AS n_docs, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, avg(score) AS avg_score,
  CASE WHEN avg(score) IS NULL THEN NULL WHEN avg(score) > 0 THEN 'bullish' ELSE 'bearish' END AS signal
FROM scored_posts WHERE "user" IS NOT NULL GROUP BY "user"
