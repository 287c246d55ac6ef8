-- confusion_matrix_weak_labels: reference result over the landed tables (DuckDB dialect).
WITH pairs AS (SELECT CASE WHEN lower(text) LIKE '%hate%' OR lower(text) LIKE '%worst%' OR lower(text) LIKE '%loss%' THEN 'negative' WHEN lower(text) LIKE '%happy%' OR lower(text) LIKE '%profit%' OR lower(text) LIKE '%growth%' THEN 'positive' ELSE 'neutral' END AS label, sentiment AS prediction FROM scored_posts WHERE text IS NOT NULL AND sentiment IS NOT NULL),
cls AS (SELECT DISTINCT c FROM (SELECT label AS c FROM pairs UNION ALL SELECT prediction FROM pairs))
SELECT a.c AS label, b.c AS prediction,
  (SELECT count(*) FROM pairs p WHERE p.label = a.c AND p.prediction = b.c) AS n
FROM cls a, cls b
