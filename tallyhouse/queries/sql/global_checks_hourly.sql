SELECT 'open_quarantine_count' AS name, count(*) AS observed_value, 100::BIGINT AS threshold,
       count(*) >= 100 AS triggered
FROM quarantine
WHERE status = 'open'
