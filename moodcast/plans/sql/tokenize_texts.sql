-- tokenize_texts: reference result over the landed tables (DuckDB dialect).
WITH e AS (SELECT example_id, any_value(text) AS text FROM labelled_posts GROUP BY example_id),
s AS (SELECT example_id, string_split_regex(lower(text), '[ \t\n\r\f\v]') AS parts FROM e),
t AS (SELECT example_id, parts,
        coalesce(list_last(list_filter(list_transform(parts, lambda x, i: CASE WHEN x <> '' THEN i END), lambda y: y IS NOT NULL)), 0) AS keep
      FROM s)
SELECT example_id,
  CASE WHEN len(parts) = 1 THEN parts ELSE parts[1:keep] END AS tokens,
  CAST(CASE WHEN len(parts) = 1 THEN 1 ELSE keep END AS INTEGER) AS n_tokens
FROM t
