-- Each non-null DDL with its backticks removed.
SELECT "offset", replace(json_extract_string(decode(value), '$.ddl'), '`', '') AS ddl_plain
FROM schema_history WHERE json_extract_string(decode(value), '$.ddl') IS NOT NULL
