-- Hourly change counts per table by commit time, over readable distinct positions of the source database.
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt FROM change_log
  WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
), env AS (
  SELECT topic, CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), c AS (
  SELECT string_split(topic, '.')[3] AS table_name, CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS ms,
         json_extract_string(env, '$.op') AS op
  FROM env
)
SELECT table_name, date_trunc('hour', make_timestamp(ms * 1000)) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE op = 'd') AS n_deletes
FROM c WHERE ms IS NOT NULL GROUP BY ALL
