-- token_document_frequency: reference result over the landed tables (DuckDB dialect).
WITH e AS (SELECT example_id, any_value(text) AS text FROM labelled_posts GROUP BY example_id),
u AS (SELECT example_id, unnest(string_split_regex(lower(text), '[ \t\n\r\f\v]')) AS token FROM e)
SELECT token, count(DISTINCT example_id) AS n_texts, count(*) AS n_occurrences FROM u WHERE token <> '' GROUP BY token
