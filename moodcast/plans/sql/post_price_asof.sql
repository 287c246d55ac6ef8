-- post_price_asof: reference result over the landed tables (DuckDB dialect).
WITH mm AS (
  SELECT doc_id, upper(unnest(list_filter(regexp_extract_all(text, '\$([A-Za-z]+)', 1), lambda x: length(x) <= 5))) AS symbol FROM scored_posts WHERE text IS NOT NULL),
ment AS (SELECT doc_id, symbol, count(*) AS n_times FROM mm WHERE symbol IN (SELECT symbol FROM tickers)
         GROUP BY doc_id, symbol), ticks AS (
  SELECT tick_id, upper(trim(any_value(symbol), ' 	

')) AS symbol, any_value(tick_time) AS tick_time,
    any_value(price) AS price, any_value(size) AS size
  FROM price_ticks GROUP BY tick_id),
ct AS (SELECT * FROM ticks WHERE price > 0 AND symbol IN (SELECT symbol FROM tickers)),
pm AS (SELECT m.doc_id, m.symbol, make_timestamp(CAST(round(s.timestamp * 1000000) AS BIGINT))::TIMESTAMPTZ AS event_time
       FROM ment m JOIN scored_posts s USING (doc_id) WHERE s.timestamp IS NOT NULL),
ranked AS (
  SELECT pm.doc_id, pm.symbol, pm.event_time, ct.tick_id, ct.tick_time, ct.price,
    row_number() OVER (PARTITION BY pm.doc_id, pm.symbol ORDER BY ct.tick_time DESC, ct.tick_id DESC) AS rn
  FROM pm LEFT JOIN ct ON ct.symbol = pm.symbol AND ct.tick_time <= pm.event_time)
SELECT doc_id, symbol, event_time, tick_id, tick_time, price FROM ranked WHERE rn = 1
