-- A row opens a version unless its own landing has a better one, or an earlier landing one that is as new.
SELECT ingestion_id AS bronze_ingestion_id, id AS customer_id, email, first_name, last_name, country, city,
       is_active, signup_date, created_at, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM usable_rows AS r
WHERE bronze_table = 'customers' AND NOT EXISTS (
    SELECT 1 FROM usable_rows AS other
    WHERE other.bronze_table = 'customers' AND other.id = r.id
      AND (other.ingested_at < r.ingested_at AND other.updated_at >= r.updated_at
           OR other.ingested_at = r.ingested_at
              AND (other.updated_at, other.ingestion_id) > (r.updated_at, r.ingestion_id))
)
