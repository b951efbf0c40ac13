SELECT ingestion_id AS bronze_ingestion_id, id AS shipment_id, order_id, carrier, shipped_at, delivered_at,
       created_at, updated_at
FROM current_rows
WHERE bronze_table = 'shipments'
