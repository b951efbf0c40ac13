WITH quarters AS (
    SELECT date_trunc('quarter', timezone('UTC', ingested_at))::DATE AS quarter_start, count(*) AS rows_read
    FROM bronze_orders
    GROUP BY ALL
), versions AS (
    SELECT *, date_trunc('quarter', timezone('UTC', ingested_at))::DATE AS landed
    FROM usable_rows
    WHERE bronze_table = 'orders'
), states AS (
    SELECT quarter_start, id, min(landed) AS first_landed, max(landed) AS last_landed,
           last({landed: landed, status: status} ORDER BY updated_at, ingestion_id) AS best
    FROM quarters JOIN versions ON landed <= quarter_start
    GROUP BY quarter_start, id
)
SELECT quarter_start, rows_read,
       count(*) FILTER (first_landed = quarter_start) AS inserted,
       count(*) FILTER (first_landed < quarter_start AND best.landed = quarter_start) AS updated,
       count(*) FILTER (last_landed = quarter_start AND best.landed < quarter_start) AS stale,
       count(id) AS total_rows, count(*) FILTER (best.status = 'processing') AS pending_count
FROM quarters LEFT JOIN states USING (quarter_start)
GROUP BY quarter_start, rows_read
