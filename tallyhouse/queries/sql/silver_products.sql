SELECT ingestion_id AS bronze_ingestion_id, id AS product_id, sku, name AS product_name, category, price,
       created_at, updated_at
FROM current_rows
WHERE bronze_table = 'products'
