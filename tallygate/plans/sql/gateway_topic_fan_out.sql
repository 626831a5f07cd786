WITH written AS (
    SELECT 'responses' AS target_table, tenant_id, event_time AS instant FROM {{parts/first_responses}}
    UNION ALL
    SELECT 'tool_calls', tenant_id, occurred_at FROM {{rebuild_tool_calls}}
    UNION ALL
    SELECT 'catalogue', tenant_id, snapshot_at FROM {{parts/offers}}
    GROUP BY snapshot_at, server_id, tool_name, observed_by, tenant_id
)
SELECT target_table, tenant_id, instant::DATE AS event_date, count(*) AS row_count,
       min(instant) AS first_time, max(instant) AS last_time
FROM written GROUP BY ALL
