SELECT bronze_table AS resource, count(r.ingestion_id) AS bronze_rows,
       count(*) FILTER (r.is_quarantined) AS quarantined,
       count(*) FILTER (NOT r.is_quarantined AND u.id IS NULL) AS unreadable, count(u.id) - count(c.id) AS outdated,
       count(c.id) AS silver_rows, max(c.ingestion_id) AS max_ingestion_id, max(c.updated_at) AS max_updated_at
FROM log_cursors
LEFT JOIN typed_rows AS r USING (bronze_table)
LEFT JOIN usable_rows AS u USING (bronze_table, ingestion_id)
LEFT JOIN current_rows AS c USING (bronze_table, ingestion_id)
GROUP BY bronze_table
