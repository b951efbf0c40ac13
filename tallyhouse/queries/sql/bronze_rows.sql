-- The five bronze logs as one table.
SELECT 'customers' AS bronze_table, * FROM bronze_customers
UNION ALL SELECT 'products', * FROM bronze_products
UNION ALL SELECT 'orders', * FROM bronze_orders
UNION ALL SELECT 'order_items', * FROM bronze_order_items
UNION ALL SELECT 'shipments', * FROM bronze_shipments
