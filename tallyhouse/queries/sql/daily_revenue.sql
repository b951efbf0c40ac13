SELECT order_day, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM sold_items
GROUP BY order_day
