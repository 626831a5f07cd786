WITH fields AS (
    SELECT *, coalesce(body ->> 'observed_by', '') AS observer, body ->> 'tenant_id' AS tenant
    FROM {{parts/envelopes}}
)
SELECT feed, message_id, msg_time,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN NOT is_event THEN 'bad_version'
            WHEN feed = 'activity' THEN CASE WHEN event_id IS NULL THEN 'missing_id' END
            WHEN family = 'request' THEN NULL
            WHEN family = 'response' THEN CASE
                WHEN tenant IS NULL OR (body ->> 'response_event_id') IS NULL THEN 'missing_key'
                WHEN message_id IN (SELECT message_id FROM {{cost_bound_violations}}) THEN 'cost_bound' END
            WHEN family = 'tool_call' THEN CASE
                WHEN coalesce(event_id, '') = '' THEN 'missing_id'
                WHEN coalesce(body ->> 'tool_name', '') = '' THEN 'missing_tool'
                WHEN observer NOT IN ('proxy', 'gateway') THEN 'bad_observer'
                WHEN coalesce(body ->> 'outcome', '')
                    NOT IN ('ok', 'tool_error', 'timeout', 'unreachable', 'blocked', 'no_result') THEN 'bad_outcome'
                WHEN observer = 'gateway' AND coalesce(tenant, '') = '' THEN 'missing_tenant' END
            WHEN family = 'tool_catalogue' THEN CASE
                WHEN observer NOT IN ('proxy', 'gateway') THEN 'bad_observer'
                WHEN observer = 'proxy' AND trim(coalesce(body ->> 'server_id', ''), ' ') = '' THEN 'missing_server'
                WHEN observer = 'gateway' AND trim(coalesce(tenant, ''), ' ') = '' THEN 'missing_tenant'
                WHEN message_id NOT IN (SELECT message_id FROM {{parts/offers}}) THEN 'no_tools' END
            ELSE 'unknown_type' END AS reason
FROM fields WHERE reason IS NOT NULL
