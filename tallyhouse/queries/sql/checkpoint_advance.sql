SELECT stage, source_system, resource, arg_min(watermark, age) AS checkpoint_ts, NULL::BIGINT AS checkpoint_num
FROM successful_runs
WHERE stage = 'ingestion' AND rows_loaded > 0 AND watermark IS NOT NULL
GROUP BY stage, source_system, resource
UNION ALL
SELECT 'validation', 'shop_db', bronze_table, NULL, max(ingestion_id) FROM bronze_rows GROUP BY bronze_table
