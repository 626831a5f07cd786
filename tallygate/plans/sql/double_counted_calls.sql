SELECT tenant_id, occurred_at AS proxy_time, event_id AS proxy_event_id, tool_call_id, full_name,
       lead(occurred_at) OVER in_order AS gateway_time, lead(event_id) OVER in_order AS gateway_event_id
FROM (SELECT *, CASE observed_by WHEN 'gateway' THEN tool_name
                                 WHEN 'proxy' THEN server_id || '__' || tool_name END AS full_name
      FROM stored_tool_calls)
WHERE tool_call_id <> '' AND full_name IS NOT NULL
WINDOW in_order AS (PARTITION BY tenant_id, tool_call_id, full_name ORDER BY occurred_at, observed_by DESC, event_id)
QUALIFY observed_by = 'proxy' AND lead(observed_by) OVER in_order = 'gateway'
