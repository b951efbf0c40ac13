SELECT row_number() OVER (ORDER BY sum(amount) DESC, product_id)::INTEGER AS revenue_rank,
       product_id, product_name, category, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM sold_items
GROUP BY product_id, product_name, category
QUALIFY revenue_rank <= 10
