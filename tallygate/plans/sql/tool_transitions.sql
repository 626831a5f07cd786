WITH steps AS (
    SELECT tenant_id, outcome, tool_name AS from_tool,
           lead(tool_name) OVER (PARTITION BY tenant_id, flow_id ORDER BY occurred_at, event_id) AS to_tool
    FROM stored_tool_calls WHERE flow_id <> ''
)
SELECT tenant_id, from_tool, to_tool, count(*) AS transitions, count(*) FILTER (outcome <> 'ok') AS after_failure,
       transitions / sum(transitions) OVER (PARTITION BY tenant_id, from_tool) AS transition_share
FROM steps WHERE to_tool IS NOT NULL GROUP BY tenant_id, from_tool, to_tool
