SELECT bronze_table, ingested_at, count(*) AS rows_loaded, min(ingestion_id) AS first_ingestion_id,
       max(ingestion_id) AS last_ingestion_id, count(*) FILTER (is_quarantined) AS rows_quarantined,
       last_value(max(updated_at) IGNORE NULLS) OVER (PARTITION BY bronze_table ORDER BY ingested_at) AS watermark
FROM typed_rows
GROUP BY bronze_table, ingested_at
