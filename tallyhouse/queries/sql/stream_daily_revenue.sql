SELECT order_day, count(*) AS sold_items, sum(amount) AS revenue FROM sold_items GROUP BY order_day
