SELECT item.id AS order_item_id, item.order_id, coalesce(buyer.id, -1) AS customer_id,
       coalesce(buyer.country, 'unknown') AS country, coalesce(product.id, -1) AS product_id,
       coalesce(product.category, 'unknown') AS category, item.quantity::BIGINT AS quantity, item.unit_price,
       (SELECT date_sk FROM dim_date WHERE full_date = timezone('UTC', placed.order_date)::DATE) AS order_date_sk
FROM valid_source_rows AS item
JOIN valid_source_rows AS placed ON placed.resource = 'orders' AND placed.id = item.order_id
LEFT JOIN valid_source_rows AS product ON product.resource = 'products' AND product.id = item.product_id
LEFT JOIN valid_source_rows AS buyer
  ON buyer.resource = 'customers' AND buyer.id = placed.customer_id AND buyer.updated_at <= placed.order_date
WHERE item.resource = 'order_items'
