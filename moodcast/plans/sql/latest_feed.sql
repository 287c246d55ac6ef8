-- latest_feed: reference result over the landed tables (DuckDB dialect).
SELECT CAST(row_number() OVER (ORDER BY doc_id DESC) AS INTEGER) AS rank, doc_id, "user", text,
  sentiment, score
FROM (SELECT * FROM scored_posts ORDER BY doc_id DESC LIMIT 10)
