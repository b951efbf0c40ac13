WITH enlarged AS (
    SELECT * FROM validated_rows
    UNION ALL BY NAME
    SELECT *, resource AS bronze_table, 9223372036854775807 AS ingestion_id, 'infinity'::TIMESTAMPTZ AS ingested_at
    FROM valid_source_rows
    WHERE updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
), latest AS (
    SELECT * FROM enlarged
    QUALIFY row_number() OVER (PARTITION BY bronze_table, id ORDER BY updated_at DESC, ingestion_id DESC) = 1
), versions AS (
    SELECT id, country, updated_at FROM enlarged
    WHERE bronze_table = 'customers'
    QUALIFY row_number() OVER (PARTITION BY id, ingested_at ORDER BY updated_at DESC, ingestion_id DESC) = 1
        AND coalesce(updated_at > max(updated_at) OVER (
                PARTITION BY id ORDER BY ingested_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
), children AS (
    SELECT order_id, count(*) FILTER (bronze_table = 'shipments') AS parcels,
           count(*) FILTER (bronze_table = 'order_items') AS item_count,
           count(*) FILTER (product_id IN (SELECT id FROM latest WHERE bronze_table = 'products')) AS listed,
           sum(quantity * unit_price) AS total
    FROM latest
    GROUP BY order_id
)
SELECT placed.id AS order_id, placed.status, placed.updated_at,
       if(versions.id IS NULL, 'unknown', versions.country) AS country, greatest(parcels, 1) AS fact_rows,
       coalesce(item_count, 0) AS item_rows, coalesce(item_count - listed, 0) AS unknown_products,
       coalesce(total, 0)::DECIMAL(38, 2) AS amount
FROM (SELECT * FROM latest WHERE bronze_table = 'orders') AS placed
ASOF LEFT JOIN versions ON versions.id = placed.customer_id AND placed.order_date >= versions.updated_at
LEFT JOIN children ON children.order_id = placed.id
