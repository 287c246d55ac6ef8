-- price_outliers: reference result over the landed tables (DuckDB dialect).
WITH ticks AS (
  SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, tick_time, price
  FROM price_ticks WHERE price > 0),
around AS (
  SELECT *, median(price) OVER (PARTITION BY symbol ORDER BY tick_time, tick_id
    ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS usual_price
  FROM ticks WHERE symbol IN (SELECT symbol FROM tickers))
SELECT tick_id, symbol, tick_time, price, usual_price FROM around
WHERE price > 5 * usual_price OR price < usual_price / 5
