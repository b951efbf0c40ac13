WITH findings(scope, source_system, resource, name, whole, hundredths, threshold) AS (
    SELECT 'source', source_system, resource, 'consecutive_zero_row_runs', streak, NULL, 3
    FROM check_zero_row_runs WHERE triggered
    UNION ALL
    SELECT 'source', source_system, resource, 'rejection_rate_percentage', NULL,
           (20000 * abs(rows_rejected::HUGEINT) + abs(rows_inspected)) // (2 * abs(rows_inspected)), 5
    FROM check_rejection_rate WHERE triggered
    UNION ALL SELECT 'global', '', '', name, observed_value, NULL, threshold FROM global_checks_frequent WHERE triggered
    UNION ALL SELECT 'global', '', '', name, observed_value, NULL, threshold FROM global_checks_hourly WHERE triggered
    UNION ALL
    SELECT 'global', '', '', name, NULL, ((observed_value * 3.6e9)::BIGINT + 18000000) // 36000000, threshold
    FROM global_checks_daily WHERE triggered
)
SELECT scope, source_system, resource, count(*)::INTEGER AS fired,
       'Pipeline checks triggered: ' || string_agg(
           name || if(scope = 'source', ' for ' || resource || ' from ' || source_system, '') || ': observed='
           || coalesce(whole::VARCHAR, hundredths // 100 || '.' || lpad((hundredths % 100)::VARCHAR, 2, '0'))
           || ', threshold=' || threshold, '; ' ORDER BY name) AS message
FROM findings
GROUP BY scope, source_system, resource
