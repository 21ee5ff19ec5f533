-- Every distinct text sent for shipments.created_on and pickup_date, decoded.
WITH raw AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.shipments'
), env AS (
  SELECT CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), vals AS (
  SELECT 'created_on' AS column_name, json_extract_string(env, '$.after.created_on') AS text FROM env
  WHERE json_type(env, '$.after.created_on') = 'VARCHAR'
  UNION
  SELECT 'pickup_date', json_extract_string(env, '$.after.pickup_date') FROM env
  WHERE json_type(env, '$.after.pickup_date') = 'VARCHAR'
)
SELECT column_name, text,
       CASE WHEN column_name = 'created_on' THEN coalesce(
         timezone('UTC', try_strptime(trim(text, E' \t\n\r'), '%Y-%m-%dT%H:%M:%S%z')),
         try_strptime(trim(text, E' \t\n\r'), '%m/%d/%Y %H:%M:%S')) END AS as_timestamp,
       CASE WHEN column_name = 'pickup_date' AND regexp_matches(trim(text, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(trim(text, E' \t\n\r'), '%Y-%m-%d') AS DATE) END AS as_date
FROM vals
