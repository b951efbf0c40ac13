-- The rows that are usable once validation has worked off its backlog.
SELECT * FROM usable_rows JOIN log_cursors USING (bronze_table)
WHERE ingestion_id <= cursor_id
   OR (bronze_table, ingestion_id) NOT IN (SELECT (bronze_table, ingestion_id) FROM invalid_rows)
