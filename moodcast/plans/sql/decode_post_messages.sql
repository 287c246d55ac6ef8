-- decode_post_messages: reference result over the landed tables (DuckDB dialect).
WITH d AS (
  SELECT partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value
  FROM post_messages GROUP BY partition, "offset"
),
p AS (SELECT *, TRY(decode(value)) AS s FROM d),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s::JSON END AS js FROM p),
c AS (
  SELECT *, json_type(js) AS jt, json_type(js, '$.timestamp') AS tt,
         json_type(js, '$.user') AS ut, json_type(js, '$.text') AS xt
  FROM j
),
m AS (
  SELECT partition, "offset", timestamp, value,
    CASE WHEN jt = 'OBJECT' AND tt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN (js->>'$.timestamp')::DOUBLE END AS ts,
    CASE WHEN jt = 'OBJECT' AND ut = 'VARCHAR' THEN js->>'$.user' END AS "user",
    CASE WHEN jt = 'OBJECT' AND xt = 'VARCHAR' THEN js->>'$.text' END AS text,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN js IS NULL THEN 'not_json'
      WHEN jt <> 'OBJECT' THEN 'not_object'
      WHEN (tt IS NOT NULL AND tt NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
        OR (ut IS NOT NULL AND ut NOT IN ('NULL', 'VARCHAR'))
        OR (xt IS NOT NULL AND xt NOT IN ('NULL', 'VARCHAR')) THEN 'bad_type'
      WHEN xt IS DISTINCT FROM 'VARCHAR'
        OR NOT regexp_matches(js->>'$.text', '[^ \t\n\r\f\v]') THEN 'no_text'
    END AS reason,
    coalesce(jt = 'OBJECT' AND ut = 'VARCHAR', false) AS user_is_string,
    coalesce(jt = 'OBJECT' AND tt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS ts_number
  FROM c
),
g AS (SELECT * FROM m WHERE reason IS NULL)
SELECT partition, "offset", timestamp AS broker_time,
  make_timestamp(CAST(round(ts * 1000000) AS BIGINT)) AS event_time, "user", text,
  CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'no_text' THEN 'no_text' ELSE 'corrupt' END AS status
FROM m
