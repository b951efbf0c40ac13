WITH target AS (SELECT * FROM current_rows_at_cursor WHERE bronze_table = 'orders')
SELECT r.ingestion_id, r.id AS order_id, r.updated_at,
       CASE WHEN r.is_quarantined THEN 'quarantined'
            WHEN r.id IS NULL OR r.updated_at IS NULL THEN 'unreadable'
            WHEN row_number() OVER (PARTITION BY r.id, r.is_quarantined
                                    ORDER BY r.updated_at DESC NULLS LAST, r.ingestion_id DESC) > 1 THEN 'superseded'
            WHEN t.id IS NULL THEN 'insert'
            WHEN r.updated_at >= t.updated_at THEN 'update'
            ELSE 'stale' END AS outcome,
       t.ingestion_id AS target_ingestion_id
FROM typed_rows AS r LEFT JOIN target AS t USING (id)
WHERE r.bronze_table = 'orders' AND coalesce(r.ingestion_id > (SELECT max(ingestion_id) FROM target), true)
