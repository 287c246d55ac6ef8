-- top_terms_by_sentiment: reference result over the landed tables (DuckDB dialect).
WITH t AS (
  SELECT sentiment, unnest(list_filter(list_transform(regexp_split_to_array(lower(text), '[ \t\n\r\f\v]+'),
      lambda x: regexp_replace(x, '^[.,!?:;()\[\]#$@''"]+|[.,!?:;()\[\]#$@''"]+$', '', 'g')),
      lambda x: x <> '')) AS token
  FROM scored_posts WHERE text IS NOT NULL AND sentiment IS NOT NULL),
c AS (SELECT sentiment, token, count(*) AS n_occurrences FROM t GROUP BY sentiment, token),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n_occurrences DESC, token ASC) AS INTEGER) AS rank FROM c)
SELECT sentiment, rank, token, n_occurrences FROM r WHERE rank <= 20
