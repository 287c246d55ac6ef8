-- latest_posts: reference result over the landed tables (DuckDB dialect).
SELECT doc_id, timestamp, "user", text, sentiment, score, vader_latency, nb_prediction,
  nb_latency, lr_prediction, lr_latency
FROM scored_posts ORDER BY doc_id DESC LIMIT 200
