-- latency_by_model: reference result over the landed tables (DuckDB dialect).
WITH r AS (SELECT * FROM scored_posts ORDER BY doc_id DESC LIMIT 200)
SELECT 'VADER' AS model, avg(vader_latency) AS latency, count(vader_latency) AS n_values FROM r
UNION ALL SELECT 'Naive Bayes', avg(nb_latency), count(nb_latency) FROM r
UNION ALL SELECT 'Logistic Regression', avg(lr_latency), count(lr_latency) FROM r
