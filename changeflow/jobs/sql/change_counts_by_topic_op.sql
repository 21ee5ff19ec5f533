-- Daily record counts per table and kind of change.
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS txt
  FROM change_log
  WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
), p AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN
              CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END
            END AS env
  FROM raw
), c AS (
  SELECT *, CASE WHEN txt IS NULL THEN 'tombstone' WHEN env IS NULL THEN 'unreadable' ELSE 'change' END AS kind,
         json_extract_string(env, '$.op') AS op,
         CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract(env, '$.before')
              ELSE json_extract(env, '$.after') END AS key_img,
         CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS source_ms,
         string_split(topic, '.')[3] AS table_name
  FROM p
), k AS (
  SELECT *, CASE WHEN json_type(key_img) = 'OBJECT' AND json_type(key_img, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(key_img, '$.id') AS BIGINT) END AS id
  FROM c
),
pos AS (SELECT DISTINCT topic, table_name, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS day,
               CASE WHEN kind <> 'change' THEN kind ELSE coalesce(op, 'none') END AS kind FROM k)
SELECT table_name, day, kind, count(*) AS n FROM pos GROUP BY ALL
