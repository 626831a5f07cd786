WITH listed AS {{parts/server_listings}},
dated AS (
    SELECT occurred_at, tenant_id, event_id, server_id, tool_name, outcome,
           (SELECT max(snapshot_at) FROM listed
            WHERE listed.server_id = c.server_id AND snapshot_at <= c.occurred_at) AS snapshot_at
    FROM stored_tool_calls c
)
FROM dated ANTI JOIN listed USING (server_id, snapshot_at, tool_name) WHERE snapshot_at IS NOT NULL
