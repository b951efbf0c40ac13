SELECT coalesce(s.resource, c.bronze_table) AS resource, coalesce(s.id, c.id) AS entity_id,
       CASE WHEN s.id IS NULL THEN 'deleted'
            WHEN c.id IS NULL THEN 'missing'
            WHEN s.updated_at > c.updated_at THEN 'stale'
            WHEN s.updated_at < c.updated_at THEN 'ahead'
            WHEN bool_or((to_json(s) ->> field) IS DISTINCT FROM (to_json(c) ->> field)) THEN 'differs' END AS finding,
       s.updated_at AS source_updated_at, c.updated_at AS silver_updated_at
FROM source_rows AS s
FULL JOIN current_rows AS c ON c.bronze_table = s.resource AND c.id = s.id
JOIN contract_fields AS f ON f.bronze_table = coalesce(s.resource, c.bronze_table)
WHERE s.id IS NULL OR s.updated_at <= TIMESTAMPTZ '2026-09-01 00:00:00+00'
GROUP BY s.resource, c.bronze_table, s.id, c.id, s.updated_at, c.updated_at
HAVING finding IS NOT NULL
