-- payouts.paid_on epoch days as dates.
WITH raw AS (SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.payouts'),
env AS (SELECT "partition", "offset", CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
        FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
SELECT "partition", "offset", CAST(json_extract(env, '$.after.paid_on') AS BIGINT) AS days,
       DATE '1970-01-01' + CAST(json_extract(env, '$.after.paid_on') AS INTEGER) AS value
FROM env WHERE json_type(env, '$.after.paid_on') IN ('BIGINT', 'UBIGINT')
