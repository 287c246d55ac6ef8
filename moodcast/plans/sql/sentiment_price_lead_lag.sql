-- sentiment_price_lead_lag: reference result over the landed tables (DuckDB dialect).
WITH mm AS (
  SELECT doc_id, upper(unnest(list_filter(regexp_extract_all(text, '\$([A-Za-z]+)', 1), lambda x: length(x) <= 5))) AS symbol FROM scored_posts WHERE text IS NOT NULL),
ment AS (SELECT doc_id, symbol, count(*) AS n_times FROM mm WHERE symbol IN (SELECT symbol FROM tickers)
         GROUP BY doc_id, symbol), ticks AS (
  SELECT tick_id, upper(trim(any_value(symbol), ' 	

')) AS symbol, any_value(tick_time) AS tick_time,
    any_value(price) AS price, any_value(size) AS size
  FROM price_ticks GROUP BY tick_id),
ct AS (SELECT * FROM ticks WHERE price > 0 AND symbol IN (SELECT symbol FROM tickers)),
x AS (SELECT m.symbol, date_trunc('hour', make_timestamp(CAST(round(s.timestamp * 1000000) AS BIGINT))) AS hour,
        avg(s.score) AS x
      FROM ment m JOIN scored_posts s USING (doc_id)
      WHERE s.timestamp IS NOT NULL AND s.score IS NOT NULL GROUP BY 1, 2),
hc AS (SELECT symbol, date_trunc('hour', tick_time AT TIME ZONE 'UTC') AS hour,
         arg_max(price, (tick_time, tick_id)) AS close FROM ct GROUP BY 1, 2),
ret AS (SELECT b.symbol, b.hour, ln(b.close / a.close) AS y FROM hc b
        JOIN hc a ON a.symbol = b.symbol AND a.hour = b.hour - INTERVAL 1 HOUR),
lags AS (SELECT unnest(range(-6, 7)) AS lag_hours),
pairs AS (SELECT x.symbol, l.lag_hours, x.x, r.y FROM x CROSS JOIN lags l
          JOIN ret r ON r.symbol = x.symbol AND r.hour = x.hour + to_hours(l.lag_hours)),
st AS (SELECT symbol, lag_hours, count(*) AS n, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
       FROM pairs GROUP BY symbol, lag_hours)
SELECT t.symbol, CAST(l.lag_hours AS INTEGER) AS lag_hours, coalesce(n, 0) AS n_hours,
  CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r END AS correlation
FROM (SELECT DISTINCT symbol FROM tickers) t CROSS JOIN lags l
LEFT JOIN st ON st.symbol = t.symbol AND st.lag_hours = l.lag_hours
