SELECT 'stuck_runs' AS name, count(*) AS observed_value, 15::BIGINT AS threshold, count(*) > 0 AS triggered
FROM run_ledger
WHERE finished_at IS NULL AND started_at < TIMESTAMPTZ '2026-08-31 23:45:00+00'
