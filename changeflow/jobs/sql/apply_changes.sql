-- The snapshot after applying inserts, updates and deletes, keeping the snapshot's own columns.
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
), typed AS (
  SELECT id, is_delete, NOT is_delete AND any_delete AS fresh,
    json_extract_string(a, '$.shipper_ref') AS shipper_ref,
    json_extract_string(a, '$.origin_city') AS origin_city,
    json_extract_string(a, '$.dest_city') AS dest_city,
    json_extract_string(a, '$.status') AS status,
    TRY_CAST(json_extract_string(a, '$.weight_kg') AS DECIMAL(10,2)) AS weight_kg,
    TRY_CAST(json_extract_string(a, '$.quoted_fare') AS DECIMAL(12,2)) AS quoted_fare,
    CASE WHEN json_type(a, '$.pickup_date') IN ('BIGINT', 'UBIGINT') THEN DATE '1970-01-01' + CAST(json_extract(a, '$.pickup_date') AS INTEGER)
         WHEN json_type(a, '$.pickup_date') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(a, '$.pickup_date')), '^\d{4}-\d{2}-\d{2}$')
         THEN CAST(try_strptime(trim(json_extract_string(a, '$.pickup_date')), '%Y-%m-%d') AS DATE) END AS pickup_date,
    CASE WHEN json_type(a, '$.created_on') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(a, '$.created_on') AS BIGINT) * 1000)
         WHEN json_type(a, '$.created_on') = 'VARCHAR' THEN coalesce(
           timezone('UTC', try_strptime(trim(json_extract_string(a, '$.created_on')), '%Y-%m-%dT%H:%M:%S%z')),
           try_strptime(trim(json_extract_string(a, '$.created_on')), '%m/%d/%Y %H:%M:%S')) END AS created_on,
    CASE WHEN json_type(a, '$.last_updated_on') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(a, '$.last_updated_on') AS BIGINT) * 1000)
         WHEN json_type(a, '$.last_updated_on') = 'VARCHAR' THEN coalesce(
           timezone('UTC', try_strptime(trim(json_extract_string(a, '$.last_updated_on')), '%Y-%m-%dT%H:%M:%S%z')),
           try_strptime(trim(json_extract_string(a, '$.last_updated_on')), '%m/%d/%Y %H:%M:%S')) END AS last_updated_on,
    json_extract_string(a, '$.created_by') AS created_by,
    json_extract_string(a, '$.last_updated_by') AS last_updated_by,
    TRY_CAST(json_extract_string(a, '$.truck_id') AS BIGINT) AS truck_id,
    json_extract_string(a, '$.notes') AS notes,
    CAST(json_extract(a, '$.is_hazmat') AS INTEGER) <> 0 AS is_hazmat,
    TRY_CAST(json_extract_string(a, '$.priority') AS BIGINT) AS priority
  FROM per_id
), kept AS (
  SELECT t.* EXCLUDE (id), t.id, NULL::BIGINT AS priority, false AS touched FROM shipment_snapshot t
  WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM typed)
), updated AS (
  SELECT c.shipper_ref, c.origin_city, c.dest_city, c.status, c.weight_kg, c.quoted_fare, c.pickup_date, c.created_on,
         c.last_updated_on, c.created_by, c.last_updated_by, c.truck_id, c.notes, c.is_hazmat, t.dw_batch, t.id, c.priority, true
  FROM shipment_snapshot t JOIN typed c ON t.id = c.id WHERE NOT c.is_delete AND NOT c.fresh
), inserted AS (
  SELECT c.shipper_ref, c.origin_city, c.dest_city, c.status, c.weight_kg, c.quoted_fare, c.pickup_date, c.created_on,
         c.last_updated_on, c.created_by, c.last_updated_by, c.truck_id, c.notes, c.is_hazmat, NULL::VARCHAR AS dw_batch, c.id,
         c.priority, true
  FROM typed c WHERE NOT c.is_delete AND (c.fresh OR c.id NOT IN (SELECT id FROM shipment_snapshot WHERE id IS NOT NULL))
)
SELECT id, shipper_ref, origin_city, dest_city, status, weight_kg, quoted_fare, pickup_date, created_on, last_updated_on,
       created_by, last_updated_by, truck_id, notes, is_hazmat, dw_batch
FROM (SELECT * FROM kept UNION ALL SELECT * FROM updated UNION ALL SELECT * FROM inserted)
