SELECT * FROM usable_rows
QUALIFY row_number() OVER (PARTITION BY bronze_table, id ORDER BY updated_at DESC, ingestion_id DESC) = 1
