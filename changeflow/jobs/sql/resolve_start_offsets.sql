-- Start offset per discovered or saved topic partition (-2 = earliest).
WITH disc AS (
  SELECT topic, CAST(unnest(range(partitions)) AS INTEGER) AS "partition" FROM broker_topics
  WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
), led AS (SELECT topic, "partition", coalesce(max(next_offset), 0) AS s FROM offset_commits GROUP BY ALL)
SELECT coalesce(d.topic, l.topic) AS topic, coalesce(d."partition", l."partition") AS "partition",
       coalesce(l.s, -2) AS start_offset, d.topic IS NOT NULL AS discovered
FROM disc d FULL OUTER JOIN led l ON d.topic = l.topic AND d."partition" = l."partition"
