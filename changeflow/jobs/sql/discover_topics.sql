-- Broker topics of the source database.
SELECT topic, string_split(topic, '.')[3] AS table_name, partitions FROM broker_topics
WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
