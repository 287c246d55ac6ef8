-- validate_price_ticks: reference result over the landed tables (DuckDB dialect).
WITH t AS (
  SELECT tick_id, any_value(symbol) AS symbol, any_value(tick_time) AS tick_time, any_value(price) AS price,
    any_value(size) AS size, count(*) AS copies FROM price_ticks GROUP BY tick_id),
r AS (SELECT *, CASE
    WHEN upper(trim(symbol, ' 	
')) NOT IN (SELECT symbol FROM tickers) OR symbol IS NULL THEN 'unknown_symbol'
    WHEN price IS NULL THEN 'null_price'
    WHEN price <= 0 THEN 'non_positive_price'
    WHEN size IS NULL THEN 'null_size' END AS reason FROM t)
SELECT tick_id, symbol, tick_time, price, reason, copies FROM r WHERE reason IS NOT NULL
