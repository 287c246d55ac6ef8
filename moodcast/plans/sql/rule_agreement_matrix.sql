-- rule_agreement_matrix: reference result over the landed tables (DuckDB dialect).
SELECT sentiment, nb_prediction, lr_prediction, count(*) AS n,
  coalesce((sentiment = 'negative' AND nb_prediction = 0.0 AND lr_prediction = 0.0)
    OR (sentiment = 'positive' AND nb_prediction = 1.0 AND lr_prediction = 1.0)
    OR (sentiment = 'neutral' AND nb_prediction = 2.0 AND lr_prediction = 2.0), false) AS all_agree
FROM scored_posts GROUP BY sentiment, nb_prediction, lr_prediction
