SELECT md5(order_item_id::VARCHAR) AS order_item_sk, order_item_id, order_id, customer_sk,
       if(product_id IN (SELECT product_id FROM silver_products), md5(product_id::VARCHAR), '-1') AS product_sk,
       quantity, unit_price, (SELECT date_sk FROM dim_date WHERE full_date = order_day) AS order_date_sk
FROM silver_order_items JOIN placed_orders USING (order_id)
