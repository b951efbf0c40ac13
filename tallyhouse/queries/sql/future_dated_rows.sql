SELECT resource, id AS entity_id, updated_at,
       (epoch_us(updated_at) - epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00')) / 8.64e10 AS days_ahead
FROM source_rows
WHERE days_ahead > 0
