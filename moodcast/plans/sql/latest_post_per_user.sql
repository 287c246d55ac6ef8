-- latest_post_per_user: reference result over the landed tables (DuckDB dialect).
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY doc_id DESC) AS rn,
    count(*) OVER (PARTITION BY "user") AS n_docs
  FROM scored_posts WHERE "user" IS NOT NULL)
SELECT "user", doc_id, text, sentiment, score, n_docs FROM r WHERE rn = 1
