-- The current items whose order is known and neither cancelled nor returned.
SELECT order_id, order_day, country, coalesce(quantity, 0) AS quantity, coalesce(quantity * unit_price, 0) AS amount,
       coalesce(p.product_id, -1) AS product_id, if(p.product_id IS NULL, 'unknown', product_name) AS product_name,
       if(p.product_id IS NULL, 'unknown', category) AS category
FROM silver_order_items JOIN placed_orders USING (order_id) LEFT JOIN silver_products AS p USING (product_id)
WHERE coalesce(status, '') NOT IN ('cancelled', 'returned')
