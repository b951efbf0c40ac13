SELECT md5(order_id::VARCHAR) AS order_sk, order_id, customer_sk, status, payment_method,
       order_date, (SELECT date_sk FROM dim_date WHERE full_date = order_day) AS order_date_sk, carrier, shipped_at,
       (SELECT date_sk FROM dim_date WHERE full_date = timezone('UTC', shipped_at)::DATE) AS shipped_at_sk,
       delivered_at,
       (SELECT date_sk FROM dim_date WHERE full_date = timezone('UTC', delivered_at)::DATE) AS delivered_at_sk,
       placed_orders.updated_at
FROM placed_orders LEFT JOIN silver_shipments USING (order_id)
