-- The bronze rows that break their contract.
SELECT bronze_table, ingestion_id, resource_pk, count(*)::INTEGER AS error_count,
       string_agg(field || ':' || error_type, ',' ORDER BY position) AS error_list
FROM payload_errors
GROUP BY ALL
