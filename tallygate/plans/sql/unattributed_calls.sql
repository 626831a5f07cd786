SELECT server_id, tool_name, count(*) AS calls, count(*) FILTER (outcome <> 'ok') AS failures,
       min(occurred_at) AS first_time, max(occurred_at) AS last_time,
       count(*) / any_value(all_calls) AS unattributed_share
FROM (SELECT *, count(*) OVER (PARTITION BY server_id, tool_name) AS all_calls FROM stored_tool_calls)
WHERE tenant_id = '(unattributed)' GROUP BY ALL
