-- stream_offset_ranges: reference result over the landed tables (DuckDB dialect).
WITH m AS (SELECT topic, "partition", "offset", count(*) - 1 AS replays FROM post_messages GROUP BY ALL),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM m)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(replays) AS BIGINT) AS n_replays
FROM r GROUP BY topic, "partition", run
