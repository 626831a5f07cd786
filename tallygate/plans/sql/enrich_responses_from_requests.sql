WITH requests AS (
    SELECT body ->> 'tenant_id' AS tenant_id, body ->> 'request_event_id' AS request_event_id, body
    FROM {{parts/gateway_events}} WHERE family = 'request'
    QUALIFY row_number() OVER (PARTITION BY tenant_id, request_event_id ORDER BY msg_time, message_id) = 1
)
SELECT event_time, tenant_id, response_event_id, request_event_id, body IS NOT NULL AS has_request,
       coalesce(vendor, body ->> 'vendor') AS vendor, coalesce(model, body ->> 'model') AS model,
       coalesce(workflow, body ->> 'workflow') AS workflow,
       coalesce(source_app, body ->> 'source_app') AS source_app
FROM {{parts/first_responses}} LEFT JOIN requests USING (tenant_id, request_event_id)
