-- dispatch_state.last_tick_on epoch milliseconds as zone-free timestamps.
WITH raw AS (SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.dispatch_state'),
env AS (SELECT "partition", "offset", CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
        FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
SELECT "partition", "offset", CAST(json_extract(env, '$.after.last_tick_on') AS BIGINT) AS millis,
       make_timestamp(CAST(json_extract(env, '$.after.last_tick_on') AS BIGINT) * 1000) AS value
FROM env WHERE json_type(env, '$.after.last_tick_on') IN ('BIGINT', 'UBIGINT')
