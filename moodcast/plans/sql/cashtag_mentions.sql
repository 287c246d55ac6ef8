-- cashtag_mentions: reference result over the landed tables (DuckDB dialect).
WITH mm AS (
  SELECT doc_id, upper(unnest(list_filter(regexp_extract_all(text, '\$([A-Za-z]+)', 1), lambda x: length(x) <= 5))) AS symbol FROM scored_posts WHERE text IS NOT NULL),
ment AS (SELECT doc_id, symbol, count(*) AS n_times FROM mm WHERE symbol IN (SELECT symbol FROM tickers)
         GROUP BY doc_id, symbol)
SELECT doc_id, symbol, n_times FROM ment
