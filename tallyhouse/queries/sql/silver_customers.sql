SELECT ingestion_id AS bronze_ingestion_id, id AS customer_id, email, first_name, last_name, country, city,
       is_active, signup_date, created_at, updated_at
FROM current_rows
WHERE bronze_table = 'customers'
