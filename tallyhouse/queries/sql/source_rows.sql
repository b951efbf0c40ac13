-- The five source tables as one.
SELECT 'customers' AS resource, * FROM src_customers
UNION ALL BY NAME SELECT 'products' AS resource, * FROM src_products
UNION ALL BY NAME SELECT 'orders' AS resource, * FROM src_orders
UNION ALL BY NAME SELECT 'order_items' AS resource, * FROM src_order_items
UNION ALL BY NAME SELECT 'shipments' AS resource, * FROM src_shipments
