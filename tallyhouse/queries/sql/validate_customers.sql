SELECT ingestion_id, field, error_type, resource_pk
FROM payload_errors JOIN log_cursors USING (bronze_table)
WHERE bronze_table = 'customers' AND ingestion_id > cursor_id
