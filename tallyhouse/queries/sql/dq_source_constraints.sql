WITH cells AS (
    SELECT 'src_' || bronze_table AS table_name, field AS column_name, may_be_null, s.resource,
           to_json(s) ->> field AS content
    FROM contract_fields LEFT JOIN source_rows AS s ON s.resource = bronze_table
)
SELECT table_name, column_name, 'not_null' AS rule, count(resource) - count(content) AS failures
FROM cells WHERE NOT may_be_null GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'unique', count(content) FILTER (copies > 1)
FROM (SELECT table_name, column_name, content, count(*) AS copies FROM cells GROUP BY ALL)
WHERE column_name IN ('id', 'email', 'sku') GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'relationships', count(content) - count(parent.id)
FROM cells LEFT JOIN source_rows AS parent ON parent.resource = column_name[:-4] || 's' AND parent.id::VARCHAR = content
WHERE ends_with(column_name, '_id') GROUP BY table_name, column_name
UNION ALL
SELECT 'src_orders', 'status', 'accepted_values', count(*) FROM src_orders
WHERE status NOT IN ('processing', 'shipped', 'delivered', 'cancelled', 'returned')
UNION ALL
SELECT 'src_orders', 'payment_method', 'accepted_values', count(*) FROM src_orders
WHERE payment_method NOT IN ('credit_card', 'paypal', 'apple_pay', 'bank_transfer', 'google_pay')
UNION ALL SELECT 'src_products', 'price', 'not_negative', count(*) FROM src_products WHERE price < 0
UNION ALL SELECT 'src_order_items', 'unit_price', 'not_negative', count(*) FROM src_order_items WHERE unit_price < 0
UNION ALL SELECT 'src_order_items', 'quantity', 'positive', count(*) FROM src_order_items WHERE quantity <= 0
UNION ALL
SELECT 'src_shipments', 'delivered_at', 'needs_shipped', count(delivered_at) FROM src_shipments WHERE shipped_at IS NULL
UNION ALL
SELECT 'src_shipments', 'delivered_at', 'not_before_shipped', count(*) FROM src_shipments
WHERE delivered_at < shipped_at
