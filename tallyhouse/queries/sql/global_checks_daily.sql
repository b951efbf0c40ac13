SELECT 'oldest_open_quarantine_age_hours' AS name,
       coalesce(epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(min(quarantined_at)), 0) / 3.6e9
           AS observed_value,
       168::BIGINT AS threshold, observed_value >= 168 AS triggered
FROM quarantine
WHERE status = 'open'
