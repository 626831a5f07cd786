SELECT date_trunc('hour', occurred_at) AS hour_start, tenant_id, server_id, tool_name, count(*) AS calls,
       count(*) FILTER (outcome = 'ok') AS ok_calls, count(*) FILTER (outcome = 'tool_error') AS tool_error_calls,
       count(*) FILTER (outcome = 'timeout') AS timeout_calls,
       count(*) FILTER (outcome = 'unreachable') AS unreachable_calls,
       count(*) FILTER (outcome = 'blocked') AS blocked_calls,
       count(*) FILTER (outcome = 'no_result') AS no_result_calls, avg(duration_ms) AS mean_duration_ms,
       sum(result_bytes)::BIGINT AS result_bytes, sum(reduced_bytes)::BIGINT AS reduced_bytes
FROM stored_tool_calls GROUP BY ALL
