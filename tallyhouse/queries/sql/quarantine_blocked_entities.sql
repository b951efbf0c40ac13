SELECT r.bronze_table, r.id AS entity_id, if(c.id IS NULL, 'absent', 'stale') AS state, count(*) AS blocked_rows,
       count(*) FILTER (q.status = 'open') AS open_rows, min(quarantined_at) AS blocked_since,
       c.updated_at AS silver_updated_at
FROM typed_rows AS r
JOIN quarantine AS q USING (bronze_table, ingestion_id)
LEFT JOIN current_rows AS c ON c.bronze_table = r.bronze_table AND c.id = r.id
WHERE r.id IS NOT NULL AND r.updated_at IS NOT NULL
  AND (c.id IS NULL OR (r.updated_at, r.ingestion_id) > (c.updated_at, c.ingestion_id))
GROUP BY ALL
