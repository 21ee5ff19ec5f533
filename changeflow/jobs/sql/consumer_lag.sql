-- Pending records per topic partition of the source database.
WITH led AS (SELECT topic, "partition", coalesce(max(next_offset), 0) AS s FROM offset_commits GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log
      WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3)
SELECT d.topic, d."partition", any_value(l.s) AS start_offset, max(d."offset") + 1 AS end_offset,
       count(DISTINCT d."offset") FILTER (WHERE l.s IS NULL OR d."offset" >= l.s) AS pending,
       min(d."timestamp") FILTER (WHERE l.s IS NULL OR d."offset" >= l.s) AS oldest_pending_ts
FROM d LEFT JOIN led l ON d.topic = l.topic AND d."partition" = l."partition" GROUP BY ALL
