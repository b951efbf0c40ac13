SELECT source_system, resource, coalesce(v.rows_inspected, 0) AS rows_inspected,
       coalesce(v.rows_rejected, 0) AS rows_rejected,
       coalesce(v.rows_rejected, 0) / nullif(v.rows_inspected, 0) * 100 AS rejection_rate,
       coalesce(rejection_rate >= 5, false) AS triggered
FROM (SELECT DISTINCT source_system, resource FROM run_ledger)
LEFT JOIN (SELECT * FROM successful_runs WHERE stage = 'validation' AND age = 1) AS v USING (source_system, resource)
