SELECT country, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue,
       row_number() OVER (ORDER BY sum(amount) DESC, country NULLS LAST)::INTEGER AS revenue_rank
FROM sold_items
GROUP BY country
