-- Source-database records at or after their partition's saved position.
WITH led AS (SELECT topic, "partition", coalesce(max(next_offset), 0) AS s FROM offset_commits GROUP BY ALL)
SELECT c.* FROM change_log c LEFT JOIN led l ON c.topic = l.topic AND c."partition" = l."partition"
WHERE starts_with(c.topic, 'haul.freight_core.') AND len(string_split(c.topic, '.')) = 3 AND (l.s IS NULL OR c."offset" >= l.s)
