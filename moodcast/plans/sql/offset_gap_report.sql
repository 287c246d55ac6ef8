-- offset_gap_report: reference result over the landed tables (DuckDB dialect).
WITH o AS (SELECT DISTINCT partition, "offset" FROM post_messages),
n AS (SELECT partition, "offset", lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS nxt FROM o)
SELECT partition, "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt - "offset" > 1
