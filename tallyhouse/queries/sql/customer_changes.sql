SELECT customer_id, valid_from AS changed_at, attribute, lag(new_value) OVER versions AS old_value, new_value
FROM (
    SELECT customer_id, valid_from,
           unnest(['email', 'first_name', 'last_name', 'country', 'city', 'is_active', 'signup_date']) AS attribute,
           unnest([email, first_name, last_name, country, city, is_active::VARCHAR, signup_date::VARCHAR]) AS new_value
    FROM customers_snapshot
)
WINDOW versions AS (PARTITION BY customer_id, attribute ORDER BY valid_from)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
