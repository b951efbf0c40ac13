-- The successful attempts, numbered per stage and source from the newest.
SELECT *, row_number() OVER (
    PARTITION BY stage, source_system, resource
    ORDER BY finished_at DESC NULLS FIRST, run_id DESC, task_id DESC, try_number DESC
) AS age
FROM run_ledger
WHERE status = 'success'
