WITH facts AS (
    SELECT tenant_id, event_time, response_event_id, billed FROM {{parts/billed_responses}}
    UNION ALL BY NAME SELECT tenant_id, occurred_at AS event_time, outcome FROM stored_tool_calls
    UNION ALL BY NAME SELECT tenant_id, snapshot_at AS event_time, tool_name FROM stored_catalogue
    UNION ALL BY NAME SELECT tenant_id, event_time, event_id, user_id FROM stored_activity
)
SELECT tenant_id, event_time::DATE AS event_date, count(response_event_id) AS requests, sum(billed) AS billed_usd,
       count(outcome) AS tool_calls, count(*) FILTER (outcome <> 'ok') AS tool_failures,
       count(DISTINCT tool_name) AS tools_offered, count(event_id) AS activity_events,
       count(DISTINCT user_id) AS active_users
FROM facts WHERE tenant_id IS NOT NULL GROUP BY ALL
