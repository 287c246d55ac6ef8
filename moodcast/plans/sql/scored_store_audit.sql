-- scored_store_audit: reference result over the landed tables (DuckDB dialect).
WITH c AS (
  SELECT doc_id, list_filter([
    CASE WHEN text IS NULL THEN 'missing_text' END,
    CASE WHEN score IS NULL OR score < -1 OR score > 1 THEN 'score_out_of_range' END,
    CASE WHEN score IS NOT NULL AND sentiment IS NOT NULL AND sentiment <> (
      CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative' ELSE 'neutral' END)
      THEN 'sentiment_mismatch' END,
    CASE WHEN text IS NOT NULL AND nb_prediction IS NOT NULL AND nb_prediction <> CASE WHEN contains(lower(text), 'loss') OR contains(lower(text), 'worst') OR contains(lower(text), 'hate') THEN 0.0 WHEN contains(lower(text), 'profit') OR contains(lower(text), 'growth') OR contains(lower(text), 'happy') THEN 1.0 ELSE 2.0 END
      THEN 'rule_a_mismatch' END,
    CASE WHEN text IS NOT NULL AND lr_prediction IS NOT NULL AND lr_prediction <> CASE WHEN contains(lower(text), 'loss') OR contains(lower(text), 'bad') THEN 0.0 WHEN contains(lower(text), 'profit') OR contains(lower(text), 'good') THEN 1.0 ELSE 2.0 END
      THEN 'rule_b_mismatch' END,
    CASE WHEN timestamp IS NULL THEN 'missing_timestamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM scored_posts)
SELECT doc_id, reasons FROM c WHERE len(reasons) > 0
