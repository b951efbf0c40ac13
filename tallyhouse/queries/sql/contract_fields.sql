-- The keys of each entity's payloads, in column order, and their kinds.
SELECT bronze_table, position, field,
       CASE WHEN field IN ('id', 'customer_id', 'order_id', 'product_id', 'quantity') THEN 'int'
            WHEN field IN ('price', 'unit_price') THEN 'decimal'
            WHEN field = 'is_active' THEN 'bool'
            WHEN field = 'signup_date' THEN 'date'
            WHEN field = 'order_date' OR ends_with(field, '_at') THEN 'datetime'
            WHEN field IN ('status', 'payment_method') THEN 'enum'
            ELSE 'string' END AS kind,
       field IN ('city', 'shipped_at', 'delivered_at') AS may_be_null
FROM (
    SELECT bronze_table, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT bronze_table, ['id'] || attributes || ['created_at', 'updated_at'] AS fields
        FROM (VALUES
            ('customers', ['email', 'first_name', 'last_name', 'country', 'city', 'is_active', 'signup_date']),
            ('products', ['sku', 'name', 'category', 'price']),
            ('orders', ['customer_id', 'status', 'payment_method', 'order_date']),
            ('order_items', ['order_id', 'product_id', 'quantity', 'unit_price']),
            ('shipments', ['order_id', 'carrier', 'shipped_at', 'delivered_at'])
        ) AS entities(bronze_table, attributes)
    )
)
