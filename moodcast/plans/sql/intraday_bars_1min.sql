-- intraday_bars_1min: reference result over the landed tables (DuckDB dialect).
WITH ticks AS (
  SELECT tick_id, upper(trim(any_value(symbol), ' 	
')) AS symbol, any_value(tick_time) AS tick_time,
    any_value(price) AS price, any_value(size) AS size
  FROM price_ticks GROUP BY tick_id),
ct AS (SELECT * FROM ticks WHERE price > 0 AND symbol IN (SELECT symbol FROM tickers))
SELECT symbol, date_trunc('minute', tick_time) AS minute,
  arg_min(price, (tick_time, tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (tick_time, tick_id)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
  count(*) AS n_prints
FROM ct GROUP BY symbol, date_trunc('minute', tick_time)
