SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       coalesce(max(copies), 0) AS max_rows_per_key, row_count = distinct_keys AS passed
FROM (VALUES ('fct_orders'), ('fct_order_items')) AS facts(table_name)
LEFT JOIN (
    SELECT 'fct_orders' AS table_name, count(*) AS copies FROM fct_orders GROUP BY order_id
    UNION ALL SELECT 'fct_order_items', count(*) FROM fct_order_items GROUP BY order_item_id
) USING (table_name)
GROUP BY table_name
