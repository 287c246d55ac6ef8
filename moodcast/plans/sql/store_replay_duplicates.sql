-- store_replay_duplicates: reference result over the landed tables (DuckDB dialect).
SELECT timestamp, "user", text, count(*) AS n_docs, min(doc_id) AS first_doc_id,
  max(doc_id) AS last_doc_id
FROM scored_posts GROUP BY timestamp, "user", text HAVING count(*) > 1
