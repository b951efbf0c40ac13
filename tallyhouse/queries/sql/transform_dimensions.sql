WITH first_run AS (
    SELECT id, email, country, updated_at FROM current_rows_at_cursor WHERE bronze_table = 'customers'
), versions AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT id, email, country, updated_at
    FROM current_rows ANTI JOIN first_run USING (id, updated_at)
    WHERE bronze_table = 'customers'
)
SELECT 'customer' AS dimension, md5(id || '-' || timezone('UTC', updated_at) || '+00') AS member_sk, id AS member_id,
       email AS label, country AS segment, updated_at AS valid_from,
       updated_at = max(updated_at) OVER (PARTITION BY id) AS is_current
FROM versions
UNION ALL SELECT 'customer', '-1', -1, 'unknown', 'unknown', TIMESTAMPTZ '1900-01-01 00:00:00+00', true
UNION ALL SELECT 'product', product_sk, product_id, product_name, category, NULL, true FROM dim_product
