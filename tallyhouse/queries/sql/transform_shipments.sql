WITH states AS (
    SELECT 1 AS run_no, * FROM current_rows_at_cursor WHERE bronze_table = 'shipments'
    UNION ALL BY NAME SELECT unnest([2, 3]) AS run_no, * FROM current_rows WHERE bronze_table = 'shipments'
), runs AS (
    SELECT r.run_no, count(s.id) - count(earlier.id) AS inserted,
           count(*) FILTER (s.ingestion_id <> earlier.ingestion_id) AS updated, count(s.id) AS total_rows,
           3 * count(s.id) - count(s.order_id) - count(s.carrier) - count(s.created_at) AS null_failures,
           max(s.ingestion_id) AS max_ingestion_id, max(earlier.ingestion_id) AS read_above
    FROM (VALUES (1), (2), (3)) AS r(run_no)
    LEFT JOIN states AS s USING (run_no)
    LEFT JOIN states AS earlier ON earlier.id = s.id AND earlier.run_no = s.run_no - 1
    GROUP BY r.run_no
)
SELECT run_no, (
           SELECT count(*) FROM bronze_rows JOIN log_cursors USING (bronze_table)
           WHERE bronze_table = 'shipments' AND coalesce(ingestion_id > read_above, true)
             AND (run_no > 1 OR ingestion_id <= cursor_id)
       ) AS rows_read, inserted, updated, total_rows, null_failures, max_ingestion_id
FROM runs
