-- Every cell of every table in the warehouse, as text. An empty table gives one row of cells that are not real.
SELECT table_name, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS content,
       json_merge_patch('{}', cells) <> '{}' AS is_real,
       (cells ->> 'is_current') IS DISTINCT FROM 'false' AS is_current
FROM (
    SELECT 'bronze_customers', to_json(t) FROM (SELECT 1) LEFT JOIN bronze_customers AS t ON true
    UNION ALL SELECT 'bronze_products', to_json(t) FROM (SELECT 1) LEFT JOIN bronze_products AS t ON true
    UNION ALL SELECT 'bronze_orders', to_json(t) FROM (SELECT 1) LEFT JOIN bronze_orders AS t ON true
    UNION ALL SELECT 'bronze_order_items', to_json(t) FROM (SELECT 1) LEFT JOIN bronze_order_items AS t ON true
    UNION ALL SELECT 'bronze_shipments', to_json(t) FROM (SELECT 1) LEFT JOIN bronze_shipments AS t ON true
    UNION ALL SELECT 'quarantine', to_json(t) FROM (SELECT 1) LEFT JOIN quarantine AS t ON true
    UNION ALL SELECT 'silver_customers', to_json(t) FROM (SELECT 1) LEFT JOIN silver_customers AS t ON true
    UNION ALL SELECT 'silver_products', to_json(t) FROM (SELECT 1) LEFT JOIN silver_products AS t ON true
    UNION ALL SELECT 'silver_orders', to_json(t) FROM (SELECT 1) LEFT JOIN silver_orders AS t ON true
    UNION ALL SELECT 'silver_order_items', to_json(t) FROM (SELECT 1) LEFT JOIN silver_order_items AS t ON true
    UNION ALL SELECT 'silver_shipments', to_json(t) FROM (SELECT 1) LEFT JOIN silver_shipments AS t ON true
    UNION ALL SELECT 'dim_customer', to_json(t) FROM (SELECT 1) LEFT JOIN dim_customer AS t ON true
    UNION ALL SELECT 'dim_product', to_json(t) FROM (SELECT 1) LEFT JOIN dim_product AS t ON true
    UNION ALL SELECT 'dim_date', to_json(t) FROM (SELECT 1) LEFT JOIN dim_date AS t ON true
    UNION ALL SELECT 'fct_orders', to_json(t) FROM (SELECT 1) LEFT JOIN fct_orders AS t ON true
    UNION ALL SELECT 'fct_order_items', to_json(t) FROM (SELECT 1) LEFT JOIN fct_order_items AS t ON true
) AS all_rows(table_name, cells)
