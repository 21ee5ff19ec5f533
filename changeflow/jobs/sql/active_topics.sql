-- Topics with at least one record.
SELECT DISTINCT topic FROM change_log
