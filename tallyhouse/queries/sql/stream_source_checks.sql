SELECT source_system, resource, attempts, streak, rejection_rate, NOT (z.triggered OR r.triggered) AS ready
FROM (SELECT source_system, resource, count(*) AS attempts FROM run_ledger GROUP BY ALL)
JOIN check_zero_row_runs AS z USING (source_system, resource)
JOIN check_rejection_rate AS r USING (source_system, resource)
