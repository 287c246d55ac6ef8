-- sentiment_by_symbol: reference result over the landed tables (DuckDB dialect).
WITH mm AS (
  SELECT doc_id, upper(unnest(list_filter(regexp_extract_all(text, '\$([A-Za-z]+)', 1), lambda x: length(x) <= 5))) AS symbol FROM scored_posts WHERE text IS NOT NULL),
ment AS (SELECT doc_id, symbol, count(*) AS n_times FROM mm WHERE symbol IN (SELECT symbol FROM tickers)
         GROUP BY doc_id, symbol),
agg AS (SELECT m.symbol, count(*) AS n_docs, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, avg(s.score) AS avg_score
        FROM ment m JOIN scored_posts s USING (doc_id) GROUP BY m.symbol)
SELECT t.symbol, coalesce(n_docs, 0) AS n_docs, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
  coalesce(neutral, 0) AS neutral, avg_score, CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score > 0 THEN 'bullish' ELSE 'bearish' END AS signal
FROM (SELECT DISTINCT symbol FROM tickers) t LEFT JOIN agg USING (symbol)
