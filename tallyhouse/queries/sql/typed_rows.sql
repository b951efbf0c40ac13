-- Every bronze row with the fields of all entities, null where unreadable.
SELECT bronze_table, ingestion_id, ingested_at, payload,
       readings['id']::BIGINT AS id,
       readings['customer_id']::BIGINT AS customer_id,
       readings['order_id']::BIGINT AS order_id,
       readings['product_id']::BIGINT AS product_id,
       readings['quantity']::BIGINT AS quantity,
       readings['email'] AS email,
       readings['first_name'] AS first_name,
       readings['last_name'] AS last_name,
       readings['country'] AS country,
       readings['city'] AS city,
       readings['sku'] AS sku,
       readings['name'] AS name,
       readings['category'] AS category,
       readings['status'] AS status,
       readings['payment_method'] AS payment_method,
       readings['carrier'] AS carrier,
       readings['is_active']::BOOLEAN AS is_active,
       readings['signup_date']::DATE AS signup_date,
       readings['price']::DECIMAL(10, 2) AS price,
       readings['unit_price']::DECIMAL(10, 2) AS unit_price,
       readings['order_date']::TIMESTAMPTZ AS order_date,
       readings['shipped_at']::TIMESTAMPTZ AS shipped_at,
       readings['delivered_at']::TIMESTAMPTZ AS delivered_at,
       readings['created_at']::TIMESTAMPTZ AS created_at,
       readings['updated_at']::TIMESTAMPTZ AS updated_at,
       (bronze_table, ingestion_id) IN (SELECT (bronze_table, ingestion_id) FROM quarantine) AS is_quarantined
FROM bronze_rows
LEFT JOIN (
    SELECT bronze_table, ingestion_id, map_from_entries(list((field, reading))) AS readings
    FROM payload_fields
    GROUP BY ALL
) USING (bronze_table, ingestion_id)
