SELECT * FROM stored_catalogue WHERE observed_by = 'proxy' AND tenant_id IS NULL AND server_id IS NOT NULL
