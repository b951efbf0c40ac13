SELECT link.table_name, link.column_name, 'relationships' AS rule,
       count(child.content) FILTER (parent.content IS NULL) AS failures
FROM (VALUES
    ('fct_orders', 'customer_sk', 'dim_customer', 'customer_sk'),
    ('fct_orders', 'order_date_sk', 'dim_date', 'date_sk'),
    ('fct_orders', 'shipped_at_sk', 'dim_date', 'date_sk'),
    ('fct_orders', 'delivered_at_sk', 'dim_date', 'date_sk'),
    ('fct_order_items', 'customer_sk', 'dim_customer', 'customer_sk'),
    ('fct_order_items', 'product_sk', 'dim_product', 'product_sk'),
    ('fct_order_items', 'order_date_sk', 'dim_date', 'date_sk'),
    ('silver_orders', 'customer_id', 'silver_customers', 'customer_id'),
    ('silver_order_items', 'order_id', 'silver_orders', 'order_id'),
    ('silver_order_items', 'product_id', 'silver_products', 'product_id'),
    ('silver_shipments', 'order_id', 'silver_orders', 'order_id')
) AS link(table_name, column_name, parent_table, parent_column)
LEFT JOIN warehouse_cells AS child USING (table_name, column_name)
LEFT JOIN warehouse_cells AS parent
  ON parent.table_name = parent_table AND parent.column_name = parent_column AND parent.content = child.content
GROUP BY link.table_name, link.column_name
