SELECT * FROM typed_rows ANTI JOIN invalid_rows USING (bronze_table, ingestion_id)
