SELECT category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       row_number() OVER (ORDER BY sum(amount) DESC, category NULLS LAST)::INTEGER AS revenue_rank
FROM sold_items
GROUP BY category
