SELECT customer_sk, customer_id, email, first_name, last_name, country, city, is_active, signup_date,
       valid_to IS NULL AS is_current, valid_from,
       strftime(timezone('UTC', valid_until), '%Y-%m-%d %H:%M:%S.%f') AS valid_to
FROM customer_versions
UNION ALL
SELECT '-1', -1, 'unknown', 'unknown', 'unknown', 'unknown', NULL, false, DATE '1900-01-01', true,
       TIMESTAMPTZ '1900-01-01 00:00:00+00', '9999-12-31 00:00:00.000000'
