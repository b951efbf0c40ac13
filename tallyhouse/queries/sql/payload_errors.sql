-- Every contract error in the bronze logs.
SELECT bronze_table, ingestion_id, position, field, error_type, resource_pk
FROM (
    SELECT *,
           max(content) FILTER (field = 'id') OVER (PARTITION BY bronze_table, ingestion_id) AS resource_pk,
           CASE
               WHEN json_type IS NULL THEN 'missing'
               WHEN json_type = 'null' AND may_be_null THEN NULL
               WHEN field = 'status'
                   THEN if(content IN ('processing', 'shipped', 'delivered', 'cancelled', 'returned'), NULL, 'enum')
               WHEN field = 'payment_method'
                   THEN if(content IN ('credit_card', 'paypal', 'apple_pay', 'bank_transfer', 'google_pay'),
                           NULL, 'enum')
               WHEN NOT (json_type = 'string'
                         OR json_type = 'number' AND kind IN ('int', 'decimal', 'bool')
                         OR json_type = 'boolean' AND kind = 'bool') THEN kind || '_type'
               WHEN field = 'email' THEN if(
                   length(content) <= 254 AND regexp_full_match(content,
                       '[\w!#$%&''*+/=?^`{|}~-]+(\.[\w!#$%&''*+/=?^`{|}~-]+)*@'
                       || '([[:alnum:]]([[:alnum:]-]*[[:alnum:]])?\.)+[[:alnum:]]([[:alnum:]-]*[[:alnum:]])?'),
                   NULL, 'value_error')
               WHEN kind = 'int' AND json_type = 'number' AND try_cast(content AS DOUBLE) % 1 <> 0
                   THEN 'int_from_float'
               WHEN reading IS NULL THEN kind || '_parsing'
               WHEN field IN ('price', 'unit_price', 'quantity') AND try_cast(content AS DOUBLE) < 0
                   THEN 'greater_than_equal'
           END AS error_type
    FROM payload_fields
)
WHERE error_type IS NOT NULL
UNION ALL
SELECT bronze_table, ingestion_id, 0, '', 'model_type', NULL
FROM bronze_rows ANTI JOIN payload_objects USING (bronze_table, ingestion_id)
