SELECT 'consecutive_zero_row_runs' AS name, source_system, resource, streak::DOUBLE AS observed_value,
       3::DOUBLE AS threshold
FROM check_zero_row_runs WHERE triggered
UNION ALL
SELECT 'rejection_rate_percentage', source_system, resource, rejection_rate, 5 FROM check_rejection_rate WHERE triggered
