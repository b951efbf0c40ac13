WITH revalidated AS (
    SELECT quarantine_id, bronze_table, ingestion_id, id, updated_at, payload IS NOT NULL AS has_row,
           payload IS NOT NULL AND error_count IS NULL AS is_valid
    FROM quarantine AS q
    LEFT JOIN typed_rows USING (bronze_table, ingestion_id)
    LEFT JOIN invalid_rows USING (bronze_table, ingestion_id)
    WHERE q.status = 'revalidated' OR q.status = 'open' AND is_valid
), versions AS (
    SELECT bronze_table, id, updated_at, ingestion_id, true AS was_current FROM current_rows
    UNION ALL SELECT bronze_table, id, updated_at, ingestion_id, false FROM revalidated WHERE is_valid
), winners AS (
    SELECT bronze_table, id, first(ingestion_id ORDER BY updated_at DESC, ingestion_id DESC) AS winner,
           max(updated_at) AS silver_updated_at, bool_or(was_current) AS was_known
    FROM versions
    GROUP BY ALL
)
SELECT quarantine_id, bronze_table, ingestion_id, id AS entity_id,
       CASE WHEN NOT has_row THEN 'no_row' WHEN NOT is_valid THEN 'invalid' WHEN winner <> ingestion_id THEN 'outdated'
            WHEN was_known THEN 'updated' ELSE 'inserted' END AS outcome,
       silver_updated_at
FROM revalidated LEFT JOIN winners USING (bronze_table, id)
