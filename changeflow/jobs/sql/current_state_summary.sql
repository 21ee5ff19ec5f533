-- Per source table: keys seen, live after all changes, deleted, deleted then re-created, latest commit time.
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt FROM change_log
  WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
), env AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), k AS (
  SELECT *, coalesce(json_extract_string(env, '$.op') = 'd', false) AS d,
         CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS ki,
         CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS source_ms
  FROM env
), keyed AS (
  SELECT topic, "partition", "offset", d, source_ms, CAST(json_extract(ki, '$.id') AS BIGINT) AS id FROM k
  WHERE json_type(ki) = 'OBJECT' AND json_type(ki, '$.id') IN ('BIGINT', 'UBIGINT')
), per_key AS (
  SELECT topic, id, arg_max(d, ("offset", "partition")) AS last_d, bool_or(d) AS any_d, max(source_ms) AS ms
  FROM keyed GROUP BY ALL
)
SELECT string_split(topic, '.')[3] AS table_name, count(*) AS n_keys, count(*) FILTER (WHERE NOT last_d) AS n_live,
       count(*) FILTER (WHERE last_d) AS n_deleted, count(*) FILTER (WHERE NOT last_d AND any_d) AS n_recreated,
       max(ms) AS last_source_ms
FROM per_key GROUP BY ALL
