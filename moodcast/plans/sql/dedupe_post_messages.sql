-- dedupe_post_messages: reference result over the landed tables (DuckDB dialect).
WITH d AS (
  SELECT partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value
  FROM post_messages GROUP BY partition, "offset")
SELECT arg_min(partition, (timestamp, partition, "offset")) AS partition,
  arg_min("offset", (timestamp, partition, "offset")) AS "offset",
  min(timestamp) AS broker_time, value, count(*) AS deliveries
FROM d WHERE value IS NOT NULL GROUP BY value
