SELECT 'orders' AS resource, order_id AS entity_id, 'no_customer' AS reason, customer_id AS reference_id
FROM silver_orders ANTI JOIN customers_snapshot USING (customer_id)
UNION ALL
SELECT 'orders', order_id, 'before_first_version', customer_id
FROM silver_orders AS o
WHERE order_date < (SELECT min(valid_from) FROM customers_snapshot AS v WHERE v.customer_id = o.customer_id)
UNION ALL
SELECT 'orders', order_id, 'no_date', NULL FROM placed_orders ANTI JOIN dim_date ON full_date = order_day
UNION ALL
SELECT 'order_items', order_item_id, 'no_order', order_id
FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id, 'no_product', product_id
FROM silver_order_items ANTI JOIN silver_products USING (product_id)
UNION ALL
SELECT 'shipments', shipment_id, 'no_order', order_id FROM silver_shipments ANTI JOIN silver_orders USING (order_id)
