-- The trucks table's records.
SELECT "offset", "partition", topic, value FROM change_log WHERE topic = 'haul.freight_core.trucks'
