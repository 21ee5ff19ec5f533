-- Change events found under more than one distinct offset (same source identity).
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt FROM change_log
  WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
), env AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), k AS (
  SELECT *, json_extract_string(env, '$.op') AS op,
         CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS ki
  FROM env
), ident AS (
  SELECT topic, "partition", "offset", op, CAST(json_extract(ki, '$.id') AS BIGINT) AS id,
         json_extract_string(env, '$.source.file') AS source_file, CAST(json_extract(env, '$.source.pos') AS BIGINT) AS source_pos,
         CAST(json_extract(env, '$.source.row') AS BIGINT) AS source_row, CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS source_ms
  FROM k WHERE json_type(ki) = 'OBJECT' AND json_type(ki, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT topic, id, op, source_file, source_pos, source_ms, max("partition") AS "partition",
       count(DISTINCT "offset") AS n_copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM ident GROUP BY topic, id, op, source_file, source_pos, source_row, source_ms HAVING count(DISTINCT "offset") > 1
