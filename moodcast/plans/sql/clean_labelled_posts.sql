-- clean_labelled_posts: reference result over the landed tables (DuckDB dialect).
WITH e AS (
  SELECT example_id, any_value(text) AS text, any_value(label) AS raw_label, any_value(annotator) AS annotator,
    any_value(labelled_at) AS labelled_at
  FROM labelled_posts GROUP BY example_id),
c AS (SELECT *, lower(regexp_replace(raw_label, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS label FROM e),
ex AS (SELECT * FROM c WHERE label IN ('positive', 'negative', 'neutral'))
SELECT example_id, text, label, annotator, labelled_at FROM ex
