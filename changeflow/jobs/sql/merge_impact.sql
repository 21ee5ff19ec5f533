-- What applying the shipments changes does to the snapshot: rows updated, deleted, inserted, untouched.
WITH raw AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS txt
  FROM change_log WHERE topic = 'haul.freight_core.shipments' AND value IS NOT NULL
), env AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
), keyed AS (
  SELECT "partition", "offset", json_extract_string(env, '$.op') AS op, json_extract(env, '$.after') AS a,
         CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS key_img
  FROM env
), good AS (
  SELECT *, CAST(json_extract(key_img, '$.id') AS BIGINT) AS id FROM keyed
  WHERE json_type(key_img) = 'OBJECT' AND json_type(key_img, '$.id') IN ('BIGINT', 'UBIGINT')
), per_id AS (
  SELECT id, arg_max(a, "offset") AS a, arg_max(coalesce(op = 'd', false), "offset") AS is_delete,
         bool_or(coalesce(op = 'd', false)) AS any_delete
  FROM good GROUP BY id
)
, t AS (SELECT id, count(*) AS n FROM shipment_snapshot GROUP BY id)
SELECT
  coalesce(sum(t.n) FILTER (WHERE p.id IS NOT NULL AND NOT p.is_delete AND NOT (NOT p.is_delete AND p.any_delete)), 0) AS rows_updated,
  coalesce(sum(t.n) FILTER (WHERE p.id IS NOT NULL AND (p.is_delete OR p.any_delete)), 0) AS rows_deleted,
  (SELECT count(*) FROM per_id c WHERE NOT c.is_delete AND (c.any_delete OR c.id NOT IN (SELECT id FROM shipment_snapshot WHERE id IS NOT NULL))) AS rows_inserted,
  coalesce(sum(t.n) FILTER (WHERE p.id IS NULL), 0) AS rows_untouched
FROM t LEFT JOIN per_id p ON t.id = p.id
