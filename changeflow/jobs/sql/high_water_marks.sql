-- Highest offset, next position, distinct records and latest broker time per topic partition.
SELECT topic, "partition", max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS n_records, max("timestamp") AS max_timestamp
FROM change_log GROUP BY ALL
