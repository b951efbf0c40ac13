SELECT bronze_table, timezone('UTC', ingested_at)::DATE AS landing_date, count(*) AS rows_landed,
       count(*) FILTER (NOT is_readable) AS unreadable_rows,
       count(*) FILTER (is_readable AND newest IS NULL) AS first_rows,
       count(*) FILTER (is_readable AND updated_at > newest) AS newer_rows,
       count(*) FILTER (is_readable AND updated_at = newest) AS tied_rows,
       count(*) FILTER (is_readable AND updated_at < newest) AS late_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (
    SELECT *, id IS NOT NULL AND updated_at IS NOT NULL AS is_readable,
           max(updated_at) OVER (PARTITION BY bronze_table, id ORDER BY ingestion_id
                                 ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest,
           row_number() OVER (PARTITION BY bronze_table, payload ORDER BY ingestion_id) AS copy_no
    FROM typed_rows
)
GROUP BY ALL
