SELECT bronze_table AS resource, run_no,
       count(id) FILTER (updated_at > seen_before) AS rows_landed, count(id) AS total_rows,
       max(updated_at) AS watermark
FROM (
    SELECT bronze_table, unnest([1, 2, 3, 4]) AS run_no, unnest(cutoffs[:4]) AS seen_before, unnest(cutoffs[2:]) AS seen
    FROM (
        SELECT DISTINCT bronze_table,
               ['-infinity', '2026-03-01 00:00:00+00', '2026-09-01 00:00:00+00', 'infinity', 'infinity']
                   ::TIMESTAMPTZ[] AS cutoffs
        FROM contract_fields
    )
)
LEFT JOIN source_rows AS s ON s.resource = bronze_table AND updated_at <= seen
GROUP BY bronze_table, run_no
