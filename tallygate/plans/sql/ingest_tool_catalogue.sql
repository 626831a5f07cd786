SELECT snapshot_at, server_id, tool_name, observed_by, tenant_id,
       first(schema_bytes ORDER BY msg_time NULLS FIRST, message_id, position) AS schema_bytes
FROM (FROM stored_catalogue UNION ALL BY NAME FROM {{parts/offers}}) GROUP BY ALL
