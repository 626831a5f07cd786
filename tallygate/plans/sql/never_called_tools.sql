WITH offers AS (
    SELECT observed_by, CASE observed_by WHEN 'proxy' THEN server_id WHEN 'gateway' THEN tenant_id END AS offered_by,
           tool_name, count(DISTINCT snapshot_at) AS hours_offered, min(snapshot_at) AS first_offered,
           max(snapshot_at) AS last_offered, max(schema_bytes) AS max_schema_bytes
    FROM stored_catalogue WHERE offered_by IS NOT NULL GROUP BY ALL
), used(observed_by, offered_by, tool_name) AS (
    SELECT 'proxy', server_id, tool_name FROM stored_tool_calls
    UNION SELECT 'gateway', tenant_id, tool_name FROM stored_tool_calls
    UNION SELECT 'gateway', tenant_id, server_id || '__' || tool_name FROM stored_tool_calls
)
FROM offers ANTI JOIN used USING (observed_by, offered_by, tool_name)
