-- market_call_backtest: reference result over the landed tables (DuckDB dialect).
WITH means AS (
  SELECT doc_id, avg(score) OVER (ORDER BY doc_id ROWS 199 PRECEDING) AS m FROM scored_posts),
called AS (
  SELECT doc_id, CASE WHEN m > 1e-9 THEN 'bullish' WHEN m IS NOT NULL THEN 'bearish' END AS signal FROM means),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(doc_id) OVER w IS NULL OR signal IS DISTINCT FROM lag(signal) OVER w AS starts
  FROM called WINDOW w AS (ORDER BY doc_id)),
spells AS (
  SELECT doc_id AS first_doc_id, signal, coalesce(lead(n) OVER (ORDER BY n), (SELECT count(*) FROM scored_posts) + 1) - n AS n_docs,
    CASE WHEN regexp_full_match(doc_id[1:8], '[0-9a-fA-F]{8}') THEN to_timestamp(('0x' || doc_id[1:8])::BIGINT) END AS started_at
  FROM marked WHERE starts),
timed AS (SELECT *, lead(started_at) OVER (ORDER BY first_doc_id) AS ended_at FROM spells),
prints AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, tick_time, arg_max(price, tick_id) AS price
  FROM price_ticks WHERE price > 0 GROUP BY ALL),
each AS (SELECT * FROM timed, (SELECT unnest(['TSLA', 'AAPL', 'AMZN', 'GOOGL']) AS symbol)),
priced AS (
  SELECT e.*, a.price AS start_price, b.price AS end_price FROM each e
  ASOF LEFT JOIN prints a ON a.symbol = e.symbol AND e.started_at >= a.tick_time
  ASOF LEFT JOIN prints b ON b.symbol = e.symbol AND e.ended_at >= b.tick_time)
SELECT symbol, first_doc_id, signal, n_docs, started_at, ended_at, start_price, end_price, end_price / start_price - 1 AS price_return
FROM priced
