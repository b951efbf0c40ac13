SELECT * FROM typed_rows WHERE id IS NOT NULL AND updated_at IS NOT NULL AND NOT is_quarantined
