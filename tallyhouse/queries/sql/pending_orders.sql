SELECT count(*) FILTER (status = 'processing') AS pending_count, count(*) AS order_count,
       min(order_date) FILTER (status = 'processing') AS oldest_order_date
FROM silver_orders
