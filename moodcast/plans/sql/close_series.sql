-- close_series: reference result over the landed tables (DuckDB dialect).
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
  CASE WHEN regexp_matches((bar->>'$."1. open"'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim((bar->>'$."1. open"')) AS DOUBLE) END AS open,
  CASE WHEN regexp_matches((bar->>'$."2. high"'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim((bar->>'$."2. high"')) AS DOUBLE) END AS high,
  CASE WHEN regexp_matches((bar->>'$."3. low"'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim((bar->>'$."3. low"')) AS DOUBLE) END AS low,
  CASE WHEN regexp_matches((bar->>'$."4. close"'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim((bar->>'$."4. close"')) AS DOUBLE) END AS close,
  CASE WHEN regexp_matches((bar->>'$."5. volume"'), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((bar->>'$."5. volume"')) AS BIGINT) END AS volume
  FROM b),
cb AS (SELECT * FROM bars WHERE bar_time IS NOT NULL AND close IS NOT NULL),
usable AS (SELECT symbol, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM s
           WHERE series IS NOT NULL AND len(json_keys(series)) > 0 GROUP BY symbol)
SELECT cb.symbol, CAST(row_number() OVER (PARTITION BY cb.symbol ORDER BY cb.bar_time) AS INTEGER) AS seq,
  cb.bar_time, cb.close, cb.fetch_id
FROM cb JOIN usable USING (symbol, fetch_id)
