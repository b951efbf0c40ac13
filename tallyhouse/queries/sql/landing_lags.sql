-- The minutes that each row took to land, apart from each log's first landing.
SELECT bronze_table, (epoch_us(ingested_at) - epoch_us(updated_at)) / 6e7 AS minutes
FROM typed_rows
QUALIFY updated_at IS NOT NULL AND ingested_at > min(ingested_at) OVER (PARTITION BY bronze_table)
