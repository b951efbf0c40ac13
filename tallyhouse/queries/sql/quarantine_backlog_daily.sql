WITH entries AS (
    SELECT bronze_table, timezone('UTC', quarantined_at) AS opened_at,
           if(resolved_at IS NULL, 'infinity', timezone('UTC', greatest(resolved_at, quarantined_at))::DATE) AS closes
    FROM quarantine
), days AS (
    SELECT bronze_table,
           unnest(generate_series(min(opened_at)::DATE, DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM entries
    GROUP BY bronze_table
)
SELECT bronze_table, report_date,
       count(*) FILTER (opened_at::DATE = report_date) AS opened,
       count(*) FILTER (closes = report_date) AS closed,
       count(*) FILTER (closes > report_date) AS open_at_end,
       coalesce((epoch_us(report_date + 1) - epoch_us(min(opened_at) FILTER (closes > report_date))) / 3.6e9, 0)
           AS oldest_age_hours
FROM days JOIN entries USING (bronze_table)
WHERE opened_at::DATE <= report_date
GROUP BY bronze_table, report_date
