SELECT server_id, tool_name, snapshot_at,
       first(schema_bytes ORDER BY msg_time, message_id, position) AS schema_bytes
FROM {{parts/offers}} WHERE observed_by = 'proxy'
GROUP BY server_id, tool_name, snapshot_at
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY server_id)
