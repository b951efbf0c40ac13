SELECT table_name, column_name, 'not_null' AS rule, count(*) FILTER (is_real AND content IS NULL) AS failures
FROM warehouse_cells
WHERE CASE table_name
    WHEN 'quarantine' THEN column_name NOT IN ('source_system', 'resource', 'resource_pk', 'resolved_at')
    WHEN 'dim_customer' THEN column_name IN ('customer_sk', 'customer_id', 'is_current', 'valid_from', 'valid_to')
    WHEN 'dim_product' THEN column_name IN ('product_sk', 'product_id')
    WHEN 'fct_orders' THEN column_name IN ('order_sk', 'order_id', 'customer_sk', 'order_date_sk')
    WHEN 'fct_order_items' THEN column_name NOT IN ('order_id', 'quantity', 'unit_price')
    ELSE column_name NOT IN ('city', 'is_active', 'sku', 'shipped_at', 'delivered_at') END
GROUP BY table_name, column_name
