-- scorer_disagreements: reference result over the landed tables (DuckDB dialect).
SELECT doc_id, text, score, sentiment, weak_label FROM (
  SELECT *, CASE WHEN lower(text) LIKE '%hate%' OR lower(text) LIKE '%worst%' OR lower(text) LIKE '%loss%' THEN 'negative' WHEN lower(text) LIKE '%happy%' OR lower(text) LIKE '%profit%' OR lower(text) LIKE '%growth%' THEN 'positive' ELSE 'neutral' END AS weak_label FROM scored_posts
  WHERE text IS NOT NULL AND sentiment IS NOT NULL) WHERE sentiment <> weak_label
