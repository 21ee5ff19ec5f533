-- Holes between consecutive distinct offsets of each topic partition.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
l AS (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a, "offset" AS b FROM d)
SELECT topic, "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM l WHERE b > a + 1
