SELECT c.bronze_table, cursor_id AS cursor_before, count(r.ingestion_id) AS rows_inspected,
       count(error_count) AS rows_rejected, count(error_count) FILTER (NOT is_quarantined) AS entries_added,
       coalesce(max(r.ingestion_id), cursor_id) AS cursor_after
FROM log_cursors AS c
LEFT JOIN typed_rows AS r ON r.bronze_table = c.bronze_table AND r.ingestion_id > cursor_id
LEFT JOIN invalid_rows AS i ON i.bronze_table = r.bronze_table AND i.ingestion_id = r.ingestion_id
GROUP BY c.bronze_table, cursor_id
