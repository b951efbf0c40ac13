SELECT bronze_table, coalesce(error.loc[1], '') AS field, coalesce(error.type, '') AS error_type,
       count(DISTINCT quarantine_id) AS entries,
       count(DISTINCT quarantine_id) FILTER (status = 'open') AS open_entries,
       count(DISTINCT resource_pk) AS entities, min(quarantined_at) AS first_seen, max(quarantined_at) AS last_seen
FROM (SELECT *, unnest(errors) AS error FROM quarantine)
GROUP BY ALL
