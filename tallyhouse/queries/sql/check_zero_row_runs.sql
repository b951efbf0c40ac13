SELECT source_system, resource, coalesce(s.streak, 0) AS streak, coalesce(s.exact_streak, 0) AS exact_streak,
       coalesce(s.streak >= 3, false) AS triggered
FROM (SELECT DISTINCT source_system, resource FROM run_ledger)
LEFT JOIN (SELECT * FROM zero_row_streaks WHERE age = 1) AS s USING (source_system, resource)
