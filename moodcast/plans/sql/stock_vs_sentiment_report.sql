-- stock_vs_sentiment_report: reference result over the landed tables (DuckDB dialect).
WITH t AS (
  SELECT * FROM price_ticks WHERE upper(trim(symbol, ' 	
')) = 'TSLA' AND price > 0),
p AS (SELECT arg_max(price, (tick_time, tick_id)) AS price, max(tick_time) AS price_time FROM t),
r AS (SELECT * FROM scored_posts ORDER BY doc_id DESC LIMIT 50),
s AS (SELECT count(*) AS n_posts, avg(score) AS avg_sentiment FROM r)
SELECT 'TSLA' AS symbol, price, price_time, n_posts, avg_sentiment, CASE WHEN avg_sentiment IS NULL THEN NULL WHEN avg_sentiment > 0 THEN 'bullish' ELSE 'bearish' END AS signal FROM p, s
