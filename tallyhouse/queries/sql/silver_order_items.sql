SELECT ingestion_id AS bronze_ingestion_id, id AS order_item_id, order_id, product_id, quantity, unit_price,
       created_at, updated_at
FROM current_rows
WHERE bronze_table = 'order_items'
