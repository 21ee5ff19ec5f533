-- Space-separated tokens of the shipments notes text, counted.
WITH raw AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM change_log WHERE topic = 'haul.freight_core.shipments'
), env AS (
  SELECT CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS env
  FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), notes AS (
  SELECT json_extract_string(env, '$.after.notes') AS notes FROM env
  WHERE json_type(env, '$.after') = 'OBJECT' AND json_type(env, '$.after.notes') = 'VARCHAR'
)
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(notes, ' ')) AS word FROM notes) WHERE word <> '' GROUP BY word
