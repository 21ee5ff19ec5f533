-- Log positions landed more than once, and whether all copies are equal in every column.
SELECT topic, "partition", "offset", count(*) AS n_rows,
       count(DISTINCT (key, value, "timestamp", timestampType)) = 1 AS identical
FROM change_log GROUP BY ALL HAVING count(*) > 1
