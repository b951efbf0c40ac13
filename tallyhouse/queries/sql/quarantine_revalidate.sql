SELECT quarantine_id, bronze_table, ingestion_id, error_count, if(error_count = 0, 'revalidated', 'open') AS status,
       if(error_count = 0, TIMESTAMPTZ '2026-09-01 00:00:00+00', resolved_at) AS resolved_at
FROM (
    SELECT q.*, if(payload IS NULL, NULL, coalesce(error_count, 0)) AS error_count
    FROM quarantine AS q
    LEFT JOIN bronze_rows USING (bronze_table, ingestion_id)
    LEFT JOIN invalid_rows USING (bronze_table, ingestion_id)
    WHERE status = 'open'
)
