SELECT bronze_table, field, json_type, count(*) AS row_count, min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen, kind IS NOT NULL AS expected
FROM payload_members LEFT JOIN contract_fields USING (bronze_table, field)
GROUP BY ALL
