SELECT table_name, column_name, 'unique' AS rule, count(content) FILTER (copies > 1) AS failures
FROM (
    SELECT table_name, column_name, content, count(*) AS copies
    FROM warehouse_cells
    WHERE starts_with(table_name, 'bronze_') AND column_name = 'ingestion_id'
       OR starts_with(table_name, 'silver_')
          AND column_name IN ('bronze_ingestion_id', table_name[8:-2] || '_id', 'email')
       OR starts_with(table_name, 'fct_') AND column_name IN (table_name[5:-2] || '_sk', table_name[5:-2] || '_id')
       OR table_name = 'dim_customer' AND (column_name = 'customer_sk' OR column_name = 'customer_id' AND is_current)
       OR table_name = 'dim_product' AND column_name IN ('product_sk', 'product_id')
       OR column_name IN ('quarantine_id', 'date_sk', 'full_date')
    GROUP BY ALL
)
GROUP BY table_name, column_name
