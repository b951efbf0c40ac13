-- The current rows among those that validation has inspected.
SELECT * FROM usable_rows JOIN log_cursors USING (bronze_table)
WHERE ingestion_id <= cursor_id
QUALIFY row_number() OVER (PARTITION BY bronze_table, id ORDER BY updated_at DESC, ingestion_id DESC) = 1
