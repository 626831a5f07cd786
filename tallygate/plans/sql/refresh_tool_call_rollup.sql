SELECT date_trunc('hour', occurred_at) AS hour_start, tenant_id, server_id, tool_name, count(*) AS calls,
       count(*) FILTER (outcome <> 'ok') AS failures, avg(duration_ms) AS mean_duration_ms,
       sum(result_bytes)::BIGINT AS result_bytes
FROM {{ingest_tool_calls}} GROUP BY ALL
