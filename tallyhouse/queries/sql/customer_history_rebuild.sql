SELECT id AS customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       ingestion_id AS bronze_ingestion_id, email, first_name, last_name, country, city, is_active, signup_date,
       (id, updated_at) IN (SELECT (customer_id, valid_from) FROM customers_snapshot) AS in_snapshot
FROM (
    SELECT * FROM usable_rows
    WHERE bronze_table = 'customers'
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY ingestion_id DESC) = 1
)
