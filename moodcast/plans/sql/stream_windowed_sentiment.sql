-- stream_windowed_sentiment: reference result over the landed tables (DuckDB dialect).
WITH w AS (
  SELECT make_timestamp(CAST(floor(timestamp * 1000000 / 300000000) AS BIGINT) * 300000000) AS window_start, *
  FROM scored_posts WHERE timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_docs, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  avg(score) AS avg_score
FROM w GROUP BY window_start
