WITH flows AS (
    SELECT tenant_id, flow_id, count(*) AS requests, count(DISTINCT step_id) AS step_count,
           count(DISTINCT step_id) FILTER (parent_step_id IS NULL) AS root_steps, count(DISTINCT agent_id) AS agents,
           min(event_time) AS first_time, max(event_time) AS last_time, sum(billed) AS billed_usd
    FROM {{parts/billed_responses}} WHERE flow_id <> '' GROUP BY ALL
)
SELECT flows.*, count(outcome) AS tool_calls, count(*) FILTER (outcome <> 'ok') AS tool_failures
FROM flows LEFT JOIN stored_tool_calls USING (tenant_id, flow_id) GROUP BY ALL
