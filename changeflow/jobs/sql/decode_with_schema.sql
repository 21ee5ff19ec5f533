-- bids row images decoded under a given schema; values that do not fit their type are null.
WITH raw AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.bids'
), env AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), a AS (SELECT "partition", "offset", json_extract(env, '$.after') AS a FROM env WHERE json_type(env, '$.after') = 'OBJECT')
SELECT "offset", "partition",
       TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(a, '$.shipment_id') AS BIGINT) AS shipment_id,
       TRY_CAST(json_extract_string(a, '$.carrier_id') AS BIGINT) AS carrier_id,
       TRY_CAST(json_extract_string(a, '$.amount') AS DECIMAL(12,2)) AS amount,
       TRY_CAST(json_extract_string(a, '$.placed_at') AS BIGINT) AS placed_at,
       json_extract_string(a, '$.status') AS status,
       json_extract_string(a, '$.remarks') AS remarks
FROM a
