SELECT day::DATE AS full_date, strftime(day, '%Y%m%d')::INTEGER AS date_sk, day(day)::INTEGER AS day_of_month,
       isodow(day)::INTEGER AS day_of_week, month(day)::INTEGER AS month_number,
       quarter(day)::INTEGER AS calendar_quarter, year(day)::INTEGER AS calendar_year, isodow(day) > 5 AS is_weekend
FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2099-12-31', INTERVAL 1 DAY) AS days(day)
