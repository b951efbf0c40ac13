SELECT timezone('UTC', order_date)::DATE AS order_day, count(*) AS order_count FROM silver_orders GROUP BY ALL
