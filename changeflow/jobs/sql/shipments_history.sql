-- Every version of each shipment with its time span (its number, offset and span; plain columns of the image).
WITH raw AS (
  SELECT DISTINCT "offset", "partition", decode(value) AS txt
  FROM change_log WHERE topic = 'haul.freight_core.shipments' AND value IS NOT NULL
), env AS (
  SELECT "offset", CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
), keyed AS (
  SELECT "offset", env, coalesce(json_extract_string(env, '$.op') = 'd', false) AS is_delete, json_extract(env, '$.after') AS a,
         CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS ms,
         CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS key_img
  FROM env
), good AS (
  SELECT *, CAST(json_extract(key_img, '$.id') AS BIGINT) AS id FROM keyed
  WHERE json_type(key_img) = 'OBJECT' AND json_type(key_img, '$.id') IN ('BIGINT', 'UBIGINT')
), once AS (
  SELECT * FROM good QUALIFY row_number() OVER (
    PARTITION BY id, ms, json_extract_string(env, '$.source.file'), json_extract_string(env, '$.source.pos'), json_extract_string(env, '$.source.row')
    ORDER BY "offset") = 1
), spans AS (
  SELECT *, lead(ms) OVER w AS next_ms, lead("offset") OVER w AS next_offset,
         sum(CASE WHEN is_delete THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY ms, "offset") AS version
  FROM once WINDOW w AS (PARTITION BY id ORDER BY ms, "offset")
)
SELECT id, CAST(version AS BIGINT) AS version, "offset", make_timestamp(ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to,
       next_offset IS NULL AS is_current, json_extract_string(a, '$.shipper_ref') AS shipper_ref, json_extract_string(a, '$.status') AS status,
       json_extract_string(a, '$.notes') AS notes, TRY_CAST(json_extract_string(a, '$.priority') AS BIGINT) AS priority
FROM spans WHERE NOT is_delete
