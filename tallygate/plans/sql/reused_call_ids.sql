SELECT tenant_id, tool_call_id,
       count(DISTINCT event_id) FILTER (observed_by IN ('proxy', 'both')) AS proxy_events,
       count(DISTINCT CASE observed_by WHEN 'gateway' THEN event_id WHEN 'both' THEN gateway_event_id END)
           AS gateway_events,
       count(*) AS row_count, min(occurred_at) AS first_time, max(occurred_at) AS last_time
FROM stored_tool_calls WHERE tool_call_id <> '' GROUP BY ALL HAVING proxy_events > 1 OR gateway_events > 1
