SELECT run_id, task_id, try_number, source_system, resource, finished_at, 'consecutive_zero_row_runs' AS name,
       streak::DOUBLE AS observed_value
FROM zero_row_streaks WHERE streak >= 3
UNION ALL
SELECT run_id, task_id, try_number, source_system, resource, finished_at, 'rejection_rate_percentage',
       rows_rejected / nullif(rows_inspected, 0) * 100 AS rate
FROM successful_runs WHERE stage = 'validation' AND rate >= 5
