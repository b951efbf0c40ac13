SELECT quarantine_id, if(changed, 'superseded', status) AS status,
       if(changed, TIMESTAMPTZ '2026-09-01 00:00:00+00', resolved_at) AS resolved_at, changed
FROM (
    SELECT *, q.status = 'open' AND EXISTS (
        SELECT 1 FROM usable_rows AS u
        WHERE u.bronze_table = q.bronze_table AND u.id::VARCHAR = q.resource_pk AND u.ingestion_id > q.ingestion_id
    ) AS changed
    FROM quarantine AS q
)
