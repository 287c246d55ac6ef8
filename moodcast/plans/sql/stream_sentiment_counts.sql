-- stream_sentiment_counts: reference result over the landed tables (DuckDB dialect).
SELECT sentiment, count(*) AS n, avg(score) AS avg_score
FROM scored_posts WHERE sentiment IS NOT NULL GROUP BY sentiment
