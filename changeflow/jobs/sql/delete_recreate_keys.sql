-- Keys deleted and later written again.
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
pos AS (SELECT DISTINCT topic, table_name, "partition", "offset", op, id FROM k WHERE kind = 'change' AND id IS NOT NULL),
per_key AS (
  SELECT topic, table_name, id,
         max("offset") FILTER (WHERE coalesce(op, '') <> 'd') AS last_write,
         arg_max(coalesce(op = 'd', false), "offset") AS final_is_delete
  FROM pos GROUP BY ALL
),
del AS (
  SELECT p.topic, p.id, max(p."offset") AS last_delete_offset
  FROM pos p JOIN per_key k USING (topic, id)
  WHERE p.op = 'd' AND p."offset" < k.last_write GROUP BY ALL
),
re AS (
  SELECT p.topic, p.id, d.last_delete_offset, min(p."offset") AS recreate_offset
  FROM pos p JOIN del d USING (topic, id)
  WHERE coalesce(p.op, '') <> 'd' AND p."offset" > d.last_delete_offset GROUP BY ALL
)
SELECT k.table_name, k.id, re.last_delete_offset, re.recreate_offset, k.final_is_delete
FROM re JOIN per_key k USING (topic, id)
