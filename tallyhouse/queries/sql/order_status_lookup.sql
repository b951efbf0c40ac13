SELECT order_id, shipment_id, customer_id, email, status, order_date,
       count(shipped_at) OVER (PARTITION BY order_id) > 0 AS has_shipped, carrier, shipped_at, delivered_at,
       silver_orders.updated_at AS order_updated_at
FROM silver_orders LEFT JOIN silver_shipments USING (order_id) LEFT JOIN silver_customers USING (customer_id)
