SELECT id AS customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       ingestion_id AS bronze_ingestion_id, email, first_name, last_name, country, city, is_active, signup_date
FROM (
    SELECT * FROM valid_rows
    WHERE bronze_table = 'customers'
    QUALIFY row_number() OVER (PARTITION BY id, ingested_at ORDER BY updated_at DESC, ingestion_id DESC) = 1
        AND coalesce(updated_at > max(updated_at) OVER (
                PARTITION BY id ORDER BY ingested_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
)
