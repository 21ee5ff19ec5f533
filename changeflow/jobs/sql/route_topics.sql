-- Source database, table, template and target names of every record.
SELECT topic, "partition", "offset",
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[2] END AS db,
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[3] END AS table_name,
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[2] || '.' || string_split(topic, '.')[3] END AS template,
       CASE WHEN len(string_split(topic, '.')) >= 3 THEN 'etl_shadow.' || string_split(topic, '.')[3] END AS target
FROM change_log
