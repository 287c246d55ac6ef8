-- sentiment_by_hour: reference result over the landed tables (DuckDB dialect).
SELECT date_trunc('hour', make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT))) AS hour,
  count(*) AS n_docs, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, avg(score) AS avg_score
FROM scored_posts WHERE timestamp IS NOT NULL GROUP BY 1
