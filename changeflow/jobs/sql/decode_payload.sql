-- Key and value bytes as UTF-8 text.
SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text FROM change_log
