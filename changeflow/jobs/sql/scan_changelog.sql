-- Every record of the source database's topics (three segments, first two haul and freight_core).
SELECT * FROM change_log WHERE starts_with(topic, 'haul.freight_core.') AND len(string_split(topic, '.')) = 3
