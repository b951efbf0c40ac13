-- For each log, the last ingestion id that validation has inspected.
SELECT bronze_table,
       coalesce(max(ingestion_id) FILTER (ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'), 0) AS cursor_id
FROM (SELECT DISTINCT bronze_table FROM contract_fields) LEFT JOIN bronze_rows USING (bronze_table)
GROUP BY bronze_table
