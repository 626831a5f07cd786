WITH attributed AS (
    SELECT vendor, model, server_id, tool_name, outcome, result_tokens_est
    FROM stored_tool_calls JOIN stored_responses USING (tenant_id, flow_id, step_id)
    WHERE event_time <= occurred_at
    QUALIFY row_number() OVER (
        PARTITION BY occurred_at, tenant_id, event_id ORDER BY event_time DESC, response_event_id DESC) = 1
)
SELECT vendor, model, server_id, tool_name, count(*) AS calls, count(*) FILTER (outcome <> 'ok') AS failures,
       failures / calls AS failure_rate, sum(result_tokens_est)::BIGINT AS result_tokens
FROM attributed GROUP BY vendor, model, server_id, tool_name
