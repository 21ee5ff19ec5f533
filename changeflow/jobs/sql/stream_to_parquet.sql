-- payouts records with an after-image and an integer id, typed, one per distinct position.
WITH raw AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.payouts'
), env AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), a AS (
  SELECT "partition", "offset", json_extract_string(env, '$.op') AS op, json_extract(env, '$.after') AS a FROM env
  WHERE json_type(env, '$.after') = 'OBJECT' AND json_type(env, '$.after.id') IN ('BIGINT', 'UBIGINT')
)
SELECT "partition", "offset", op, CAST(json_extract(a, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(a, '$.bid_id') AS BIGINT) AS bid_id,
       TRY_CAST(json_extract_string(a, '$.amount') AS DECIMAL(20,3)) AS amount,
       json_extract_string(a, '$.currency') AS currency,
       CASE WHEN json_type(a, '$.paid_on') IN ('BIGINT', 'UBIGINT') THEN DATE '1970-01-01' + CAST(json_extract(a, '$.paid_on') AS INTEGER)
            WHEN json_type(a, '$.paid_on') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(a, '$.paid_on')), '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(trim(json_extract_string(a, '$.paid_on')), '%Y-%m-%d') AS DATE) END AS paid_on,
       json_extract_string(a, '$.memo') AS memo
FROM a
