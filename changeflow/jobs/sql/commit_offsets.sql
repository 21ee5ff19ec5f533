-- The ledger after processing every record of the source database's topics.
WITH old AS (SELECT topic, "partition", max(next_offset) AS o FROM offset_commits GROUP BY ALL),
marks AS (SELECT topic, "partition", max("offset") + 1 AS m FROM change_log
          WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3 GROUP BY ALL)
SELECT coalesce(o.topic, m.topic) AS topic, coalesce(o."partition", m."partition") AS "partition",
       greatest(o.o, m.m) AS next_offset, coalesce(m.m IS NOT NULL AND (o.o IS NULL OR m.m > o.o), false) AS advanced
FROM old o FULL OUTER JOIN marks m ON o.topic = m.topic AND o."partition" = m."partition"
