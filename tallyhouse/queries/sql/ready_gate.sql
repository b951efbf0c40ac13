WITH horizons AS (
    SELECT round_no, resource, grouped_with,
           (SELECT coalesce(max(ingestion_id), 0) FROM bronze_rows
            WHERE bronze_table = resource AND ingested_at < (cut || ' 00:00:00+00')::TIMESTAMPTZ) AS up_to
    FROM (VALUES (1, '2026-05-11'), (2, '2026-05-17'), (3, '2026-06-01'), (4, '9999-01-01')) AS r(round_no, cut),
         (VALUES ('customers', 'products'), ('products', 'products'), ('orders', 'orders'), ('order_items', 'orders'),
                 ('shipments', 'shipments')) AS g(resource, grouped_with)
), totals AS (
    SELECT *, (SELECT count(*) FROM bronze_rows WHERE bronze_table = resource AND ingestion_id <= up_to) AS seen,
           (SELECT count(*) FROM valid_rows WHERE bronze_table = resource AND ingestion_id <= up_to) AS passed
    FROM horizons
), arrivals AS (
    SELECT *, seen - lag(seen, 1, 0) OVER so_far AS rows_landed,
           seen - passed - lag(seen - passed, 1, 0) OVER so_far AS rows_rejected
    FROM totals
    WINDOW so_far AS (PARTITION BY resource ORDER BY round_no)
), health AS (
    -- A source's first run never counts towards its streak, so three empty runs can fire only in round 4.
    SELECT *, NOT (rows_landed > 0 AND rows_rejected / rows_landed * 100 >= 5)
              AND NOT (round_no = 4 AND seen = min(seen) OVER (PARTITION BY resource)) AS ready
    FROM arrivals
), gated AS (
    SELECT *, if(grouped_with = 'products', bool_or(ready) OVER together, bool_and(ready) OVER together) AS transformed
    FROM health
    WINDOW together AS (PARTITION BY round_no, grouped_with)
), merged AS (
    SELECT *, max(if(transformed, up_to, 0)) OVER so_far AS merged_up_to,
           passed - max(if(transformed, passed, 0)) OVER so_far AS rows_held
    FROM gated
    WINDOW so_far AS (PARTITION BY resource ORDER BY round_no)
), winners AS (
    SELECT round_no, resource, id, first(ingestion_id ORDER BY updated_at DESC, ingestion_id DESC) AS winner
    FROM merged JOIN valid_rows ON bronze_table = resource AND ingestion_id <= merged_up_to
    GROUP BY ALL
)
SELECT round_no, resource, rows_landed, rows_rejected, ready, transformed, rows_held,
       count(winner) AS silver_rows, max(winner) AS max_ingestion_id
FROM merged LEFT JOIN winners USING (round_no, resource)
GROUP BY ALL
