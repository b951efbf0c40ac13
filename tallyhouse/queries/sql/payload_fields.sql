-- Every declared field of every payload object, with its value as text that casts to its type, if it is readable.
SELECT bronze_table, ingestion_id, o.ingested_at, field, position, kind, may_be_null, json_type, content,
       CASE kind
           WHEN 'int' THEN CASE
               WHEN regexp_full_match(content, if(json_type = 'number', '-?[0-9]+(\.0)?', '-?[0-9]+'))
               THEN try_cast(split_part(content, '.', 1) AS BIGINT)::VARCHAR END
           WHEN 'decimal' THEN CASE
               WHEN json_type = 'number' OR regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
               THEN try_cast(content AS DECIMAL(10, 2))::VARCHAR END
           WHEN 'bool' THEN CASE
               WHEN json_type = 'number' THEN CASE try_cast(content AS DOUBLE) WHEN 1 THEN 't' WHEN 0 THEN 'f' END
               WHEN lower(content) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 't'
               WHEN lower(content) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'f' END
           WHEN 'date' THEN CASE
               WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d') AND NOT starts_with(content, '0000')
               THEN try_cast(content AS DATE)::VARCHAR END
           WHEN 'datetime' THEN CASE
               WHEN regexp_full_match(
                        content, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                    AND NOT starts_with(content, '0000')
               THEN try_cast(content || if(regexp_matches(content, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                             AS TIMESTAMPTZ)::VARCHAR END
           ELSE content
       END AS reading
FROM payload_objects AS o
JOIN contract_fields USING (bronze_table)
LEFT JOIN payload_members USING (bronze_table, ingestion_id, field)
