SELECT ingestion_id AS bronze_ingestion_id, id AS order_id, customer_id, status, payment_method, order_date,
       created_at, updated_at
FROM current_rows
WHERE bronze_table = 'orders'
