SELECT ingestion_id, resource_pk, error_list, 'open' AS status
FROM invalid_rows ANTI JOIN quarantine USING (bronze_table, ingestion_id)
WHERE bronze_table = 'order_items'
