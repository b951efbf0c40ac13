-- The customer history with surrogate keys, and an end for the open versions.
SELECT *, md5(customer_id || '-' || timezone('UTC', valid_from) || '+00') AS customer_sk,
       coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_until
FROM customers_snapshot
