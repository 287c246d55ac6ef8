-- reconcile_quotes_with_trades: reference result over the landed tables (DuckDB dialect).
WITH f AS (
  SELECT fetch_id, any_value(symbol) AS symbol, any_value(fetched_at) AS fetched_at, any_value(payload) AS payload
  FROM quote_payloads GROUP BY fetch_id),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS js FROM f),
s AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$."Time Series (5min)"') = 'OBJECT'
             THEN json_extract(js, '$."Time Series (5min)"') END AS series
      FROM j),
k AS (SELECT fetch_id, symbol, fetched_at, series, unnest(json_keys(series)) AS bar_time_text FROM s WHERE series IS NOT NULL),
b AS (SELECT fetch_id, symbol, fetched_at, bar_time_text,
        CASE WHEN regexp_matches(bar_time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN TRY_CAST(bar_time_text AS TIMESTAMP) END AS bar_time,
        json_extract(series, '$."' || bar_time_text || '"') AS bar
      FROM k),
bars AS (SELECT fetch_id, symbol, fetched_at, bar_time_text, bar_time,
  CASE WHEN regexp_matches((bar->>'$."4. close"'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim((bar->>'$."4. close"')) AS DOUBLE) END AS close
  FROM b),
cb AS (SELECT * FROM bars WHERE bar_time IS NOT NULL AND close IS NOT NULL),
newest AS (SELECT symbol, bar_time, arg_max(close, (fetched_at, fetch_id)) AS close FROM cb GROUP BY symbol, bar_time),
timed AS (SELECT *, bar_time AT TIME ZONE 'America/New_York' AS bar_end FROM newest),
once AS (SELECT * FROM timed WHERE bar_end AT TIME ZONE 'America/New_York' = bar_time
  AND (bar_end + INTERVAL 1 HOUR) AT TIME ZONE 'America/New_York' <> bar_time
  AND (bar_end - INTERVAL 1 HOUR) AT TIME ZONE 'America/New_York' <> bar_time),
ticks AS (SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, tick_time, price FROM price_ticks WHERE price > 0),
found AS (SELECT o.symbol, o.bar_time, o.bar_end, o.close, max(t.tick_time) AS traded_at, arg_max(t.price, (t.tick_time, t.tick_id)) AS traded_price
  FROM once o LEFT JOIN ticks t ON t.symbol = o.symbol AND t.tick_time > o.bar_end - INTERVAL 5 MINUTE AND t.tick_time <= o.bar_end
  GROUP BY ALL)
SELECT *, close / traded_price - 1 AS deviation FROM found
