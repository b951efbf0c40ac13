WITH states AS (
    SELECT month::DATE AS month_start, customer_id, country, is_active
    FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS months(month)
    JOIN customers_snapshot
      ON valid_from <= timezone('UTC', month) AND timezone('UTC', month) < coalesce(valid_to, 'infinity')
)
SELECT s.month_start, s.country, count(*) AS customers, count(*) FILTER (s.is_active) AS active_customers,
       count(earlier.customer_id) FILTER (earlier.country IS DISTINCT FROM s.country) AS moved_in
FROM states AS s
LEFT JOIN states AS earlier
  ON earlier.customer_id = s.customer_id AND earlier.month_start = s.month_start - INTERVAL 1 MONTH
WHERE s.month_start >= DATE '2024-09-01'
GROUP BY s.month_start, s.country
