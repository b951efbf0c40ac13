SELECT source_system, resource,
       CASE WHEN resource IN ('customers', 'products') THEN 360 WHEN resource IN ('orders', 'order_items') THEN 5
            WHEN resource = 'shipments' THEN 15 END AS target_minutes,
       max(finished_at) FILTER (
           stage = 'ingestion' AND status = 'success' AND finished_at <= TIMESTAMPTZ '2026-09-01 00:00:00+00'
       ) AS last_success,
       (epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(last_success)) / 6e7 AS age_minutes,
       target_minutes IS NOT NULL AND coalesce(age_minutes > target_minutes, true) AS triggered
FROM run_ledger
GROUP BY source_system, resource
