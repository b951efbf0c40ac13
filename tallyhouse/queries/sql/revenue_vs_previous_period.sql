WITH sales AS (
    SELECT order_day AS full_date, revenue FROM daily_revenue SEMI JOIN dim_date ON full_date = order_day
), periods AS (
    SELECT grain, date_trunc(grain, full_date)::DATE AS period_start, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT full_date, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM dim_date)
    LEFT JOIN sales USING (full_date)
    WHERE full_date BETWEEN (SELECT min(full_date) FROM sales) AND (SELECT max(full_date) FROM sales)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY grain ORDER BY period_start) AS previous_revenue,
       revenue - previous_revenue AS change_amount,
       change_amount / nullif(previous_revenue, 0) * 100 AS change_percent
FROM periods
