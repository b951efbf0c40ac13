SELECT ingestion_id AS bronze_ingestion_id, id AS order_id, customer_id, status, payment_method, order_date,
       created_at, updated_at
FROM valid_rows
WHERE bronze_table = 'orders'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, ingestion_id DESC) = 1
