-- top_posters: reference result over the landed tables (DuckDB dialect).
WITH u AS (SELECT "user", count(*) AS n_docs, avg(score) AS avg_score
           FROM scored_posts WHERE "user" IS NOT NULL GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, "user" ASC) AS INTEGER) AS rank, "user", n_docs, avg_score
FROM u ORDER BY n_docs DESC, "user" ASC LIMIT 10
