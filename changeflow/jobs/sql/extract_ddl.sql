-- DDL text and database name of each schema-history event.
SELECT "offset", json_extract_string(decode(value), '$.databaseName') AS db, json_extract_string(decode(value), '$.ddl') AS ddl
FROM schema_history
