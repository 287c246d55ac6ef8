-- rolling_sentiment_24h: reference result over the landed tables (DuckDB dialect).
WITH h AS (
  SELECT date_trunc('hour', make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT))) AS hour,
    count(*) AS n, count(score) AS n_scored, sum(score) AS s
  FROM scored_posts WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT a.hour, CAST(sum(b.n) AS BIGINT) AS n_24h, CAST(sum(b.n_scored) AS BIGINT) AS n_scored_24h,
  CASE WHEN sum(b.n_scored) > 0 THEN sum(b.s) / sum(b.n_scored) END AS avg_score_24h
FROM h a JOIN h b ON b.hour BETWEEN a.hour - INTERVAL 23 HOUR AND a.hour
GROUP BY a.hour
