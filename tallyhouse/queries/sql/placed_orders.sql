-- The current orders with their day and the customer's version at that time.
SELECT placed.*, timezone('UTC', order_date)::DATE AS order_day, coalesce(customer_sk, '-1') AS customer_sk,
       if(customer_sk IS NULL, 'unknown', country) AS country
FROM silver_orders AS placed
LEFT JOIN customer_versions AS buyer
  ON buyer.customer_id = placed.customer_id AND valid_from <= order_date AND order_date < valid_until
