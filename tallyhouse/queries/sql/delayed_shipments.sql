SELECT carrier, count(*) AS shipments, count(*) FILTER (is_delayed) AS delayed,
       count(*) FILTER (is_delayed AND delivered_at IS NULL) AS delayed_undelivered
FROM (
    SELECT *, coalesce(delivered_at, '2026-09-01 00:00:00+00') > shipped_at + INTERVAL 168 HOUR AS is_delayed
    FROM silver_shipments
)
GROUP BY carrier
