-- remove_store_replays: reference result over the landed tables (DuckDB dialect).
SELECT * FROM scored_posts QUALIFY timestamp IS NULL OR doc_id = min(doc_id) OVER (PARTITION BY timestamp, "user", text)
