-- The top-level members of all payloads. Of a repeated key the last counts.
SELECT bronze_table, ingestion_id, ingested_at, member.key AS field, member.value ->> '$' AS content,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
FROM payload_objects, json_each(payload) AS member
QUALIFY row_number() OVER (PARTITION BY bronze_table, ingestion_id, member.key ORDER BY member.id DESC) = 1
