WITH backlog AS (
    SELECT ingestion_id, cursor_id, error_count, date_trunc('month', timezone('UTC', ingested_at))::DATE AS month
    FROM bronze_rows JOIN log_cursors USING (bronze_table) LEFT JOIN invalid_rows USING (bronze_table, ingestion_id)
    WHERE bronze_table = 'orders' AND ingestion_id > cursor_id
), months AS (
    SELECT month AS landing_month, max(ingestion_id) AS cursor_after,
           coalesce(max(max(ingestion_id)) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
                    cursor_id) AS cursor_before
    FROM backlog
    GROUP BY month, cursor_id
)
SELECT row_number() OVER (ORDER BY landing_month)::INTEGER AS round_no, landing_month, cursor_before, cursor_after,
       count(*) FILTER (ingestion_id <= cursor_after) AS rows_inspected,
       count(error_count) FILTER (ingestion_id <= cursor_after) AS rows_rejected,
       count(*) FILTER (ingestion_id > cursor_after) AS rows_left
FROM months JOIN backlog ON ingestion_id > cursor_before
WHERE cursor_after > cursor_before
GROUP BY landing_month, cursor_before, cursor_after
