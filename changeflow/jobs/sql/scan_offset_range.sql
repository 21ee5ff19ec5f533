-- bids records in [smallest offset + 100, smallest offset + 600) of each partition, repeats kept.
WITH m AS (SELECT "partition", min("offset") AS m FROM change_log WHERE topic = 'haul.freight_core.bids' GROUP BY ALL)
SELECT c.* FROM change_log c JOIN m USING ("partition")
WHERE c.topic = 'haul.freight_core.bids' AND c."offset" >= m.m + 100 AND c."offset" < m.m + 600
