SELECT 'quarantine' AS table_name, 'primary_key' AS rule, count(*) AS failures
FROM (SELECT 1 FROM quarantine GROUP BY quarantine_id HAVING count(*) > 1)
UNION ALL
SELECT 'quarantine', 'unique_row', count(*)
FROM (SELECT 1 FROM quarantine GROUP BY bronze_table, ingestion_id HAVING count(*) > 1)
UNION ALL
SELECT 'quarantine', 'status_domain', count(*) FROM quarantine
WHERE status NOT IN ('open', 'revalidated', 'superseded', 'wont_fix')
UNION ALL
SELECT 'quarantine', 'resolution', count(*) FROM quarantine
WHERE if(status = 'open', resolved_at IS NOT NULL, resolved_at IS NULL)
UNION ALL
SELECT 'run_ledger', 'primary_key', count(*)
FROM (SELECT 1 FROM run_ledger GROUP BY run_id, task_id, try_number HAVING count(*) > 1)
UNION ALL
SELECT 'run_ledger', 'status_domain', count(*) FROM run_ledger WHERE status NOT IN ('running', 'success', 'failed')
