SELECT bronze_table, ingestion_id, resource_pk, status, quarantined_at, resolved_at,
       len(errors)::INTEGER AS error_count, false AS is_new
FROM quarantine
UNION ALL
SELECT bronze_table, ingestion_id, resource_pk, 'open', TIMESTAMPTZ '2026-09-01 00:00:00+00', NULL, error_count, true
FROM invalid_rows ANTI JOIN quarantine USING (bronze_table, ingestion_id)
