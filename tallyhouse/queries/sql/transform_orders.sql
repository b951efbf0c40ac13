SELECT order_id, o.customer_sk, status, o.order_date_sk, fact_rows, count(order_item_id) AS item_rows,
       count(*) FILTER (product_sk = '-1') AS unknown_products,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38, 2) AS amount
FROM (SELECT order_id, customer_sk, status, order_date_sk, count(*) AS fact_rows FROM fct_orders GROUP BY ALL) AS o
LEFT JOIN fct_order_items USING (order_id)
GROUP BY ALL
