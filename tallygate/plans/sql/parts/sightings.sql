WITH untyped AS (
    SELECT message_id, msg_time, event_id, event_time, unnest(json_transform(body, '{
        "tenant_id": "VARCHAR", "token_id": "VARCHAR", "owner_sub": "VARCHAR", "user_id": "VARCHAR",
        "agent_id": "VARCHAR", "source_app": "VARCHAR", "flow_id": "VARCHAR", "step_id": "VARCHAR",
        "tool_call_id": "VARCHAR", "tool_name": "VARCHAR", "server_id": "VARCHAR",
        "observed_by": "VARCHAR", "outcome": "VARCHAR", "findings": "VARCHAR", "occurred_at": "JSON",
        "duration_ms": "JSON", "round_trip_ms": "JSON", "result_tokens_est": "JSON",
        "result_bytes": "JSON", "reduced_bytes": "JSON", "scan_skipped": "JSON"}'))
    FROM {{parts/gateway_events}} WHERE family = 'tool_call'
)
SELECT message_id, msg_time, event_id,
       coalesce(CASE WHEN json_type(occurred_at) LIKE '%BIGINT' THEN try(to_timestamp(occurred_at::BIGINT))
                     WHEN (occurred_at ->> '$') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
                     THEN try_cast(occurred_at ->> '$' AS TIMESTAMPTZ) END, event_time) AS occurred_at,
       coalesce(nullif(tenant_id, ''), '(unattributed)') AS tenant_id,
       CASE WHEN observed_by = 'gateway' THEN event_id END AS gateway_event_id,
       CASE WHEN token_id SIMILAR TO '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
            THEN lower(token_id) END AS token_id,
       nullif(COLUMNS('^(owner_sub|source_app|(user|agent|flow|step|tool_call|server)_id)$'), ''),
       tool_name, observed_by, outcome,
       CASE WHEN json_type(COLUMNS('_(ms|est)$')) LIKE '%BIGINT' THEN try_cast(COLUMNS('_(ms|est)$') AS INT) END,
       CASE WHEN json_type(COLUMNS('_bytes$')) LIKE '%BIGINT' THEN try_cast(COLUMNS('_bytes$') AS BIGINT) END,
       CASE WHEN json_type(scan_skipped) = 'BOOLEAN' THEN scan_skipped::BOOLEAN END AS scan_skipped,
       CASE WHEN try(json_type(findings)) = 'OBJECT' THEN findings END AS findings
FROM untyped
WHERE event_id <> '' AND tool_name <> ''
  AND (observed_by = 'proxy' OR observed_by = 'gateway' AND tenant_id <> '')
  AND outcome IN ('ok', 'tool_error', 'timeout', 'unreachable', 'blocked', 'no_result')
