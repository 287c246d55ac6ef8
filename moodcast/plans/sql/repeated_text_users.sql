-- repeated_text_users: reference result over the landed tables (DuckDB dialect).
WITH t AS (SELECT "user", text, count(*) AS n FROM scored_posts
           WHERE "user" IS NOT NULL AND text IS NOT NULL GROUP BY "user", text),
u AS (SELECT "user", sum(n) AS n_docs, arg_min(text, (-n, text)) AS top_text, max(n) AS top_docs
      FROM t GROUP BY "user")
SELECT "user", CAST(n_docs AS BIGINT) AS n_docs, top_text, top_docs, top_docs::DOUBLE / n_docs AS share
FROM u WHERE n_docs >= 20 AND top_docs::DOUBLE / n_docs >= 0.5
