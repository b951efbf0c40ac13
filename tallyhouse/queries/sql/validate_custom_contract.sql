SELECT ingestion_id, if(field = '', 'object', field) AS rule
FROM payload_errors
WHERE bronze_table = 'shipments' AND field IN ('', 'order_id', 'carrier', 'shipped_at', 'delivered_at')
UNION
SELECT ingestion_id, 'carrier'
FROM typed_rows
WHERE bronze_table = 'shipments' AND (carrier = '' OR starts_with(carrier, ' ') OR ends_with(carrier, ' '))
UNION
SELECT ingestion_id, 'delivered_unshipped'
FROM typed_rows JOIN payload_members USING (bronze_table, ingestion_id)
WHERE bronze_table = 'shipments' AND delivered_at IS NOT NULL AND field = 'shipped_at' AND json_type = 'null'
UNION
SELECT ingestion_id, 'delivered_early' FROM typed_rows WHERE delivered_at < shipped_at
