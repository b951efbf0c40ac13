SELECT md5(product_id::VARCHAR) AS product_sk, product_id, sku, product_name, category, price FROM silver_products
UNION ALL
SELECT '-1', -1, 'unknown', 'unknown', 'unknown', 0.00
