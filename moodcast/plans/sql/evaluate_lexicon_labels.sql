-- evaluate_lexicon_labels: reference result over the landed tables (DuckDB dialect).
WITH pairs AS (SELECT CASE WHEN lower(text) LIKE '%hate%' OR lower(text) LIKE '%worst%' OR lower(text) LIKE '%loss%' THEN 'negative' WHEN lower(text) LIKE '%happy%' OR lower(text) LIKE '%profit%' OR lower(text) LIKE '%growth%' THEN 'positive' ELSE 'neutral' END AS label, sentiment AS prediction FROM scored_posts WHERE text IS NOT NULL AND sentiment IS NOT NULL),
cls AS (SELECT DISTINCT c FROM (SELECT label AS c FROM pairs UNION ALL SELECT prediction FROM pairs)),
stats AS (
  SELECT cls.c AS class,
    (SELECT count(*) FROM pairs p WHERE p.label = cls.c ) AS support,
    (SELECT count(*) FROM pairs p WHERE p.prediction = cls.c ) AS predicted,
    (SELECT count(*) FROM pairs p WHERE p.label = cls.c AND p.prediction = cls.c ) AS tp
  FROM cls
)
SELECT CAST(sum(support) AS BIGINT) AS n_pairs,
  CASE WHEN sum(support) > 0 THEN sum(tp)::DOUBLE / sum(support) END AS accuracy,
  CASE WHEN sum(support) > 0 THEN sum(support * CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END) / sum(support) END AS weighted_precision,
  CASE WHEN sum(support) > 0 THEN sum(support * CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END) / sum(support) END AS weighted_recall,
  CASE WHEN sum(support) > 0 THEN sum(support * CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp::DOUBLE / (support + predicted) END) / sum(support) END AS weighted_f1
FROM stats
