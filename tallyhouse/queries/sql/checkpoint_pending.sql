SELECT 'ingestion' AS stage, resource, id AS row_id, updated_at AS row_time
FROM source_rows
WHERE resource = 'products' OR updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
UNION ALL
SELECT 'validation', bronze_table, ingestion_id, ingested_at
FROM bronze_rows JOIN log_cursors USING (bronze_table)
WHERE ingestion_id > cursor_id
