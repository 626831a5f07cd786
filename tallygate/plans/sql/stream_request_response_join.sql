WITH sides AS (
    SELECT family, event_time, msg_time, message_id, body ->> 'tenant_id' AS tenant_id, body ->> 'model' AS model,
           body ->> 'request_event_id' AS request_event_id, body ->> 'response_event_id' AS response_event_id
    FROM {{parts/gateway_events}} WHERE tenant_id IS NOT NULL AND request_event_id IS NOT NULL
), requests AS (
    FROM sides WHERE family = 'request'
    QUALIFY row_number() OVER (PARTITION BY tenant_id, request_event_id ORDER BY msg_time, message_id) = 1
), responses AS (
    FROM sides WHERE family = 'response' AND response_event_id IS NOT NULL
)
SELECT q.tenant_id, q.request_event_id, q.event_time AS request_time, q.model,
       a.event_time IS NOT NULL AS answered, a.response_event_id, a.event_time AS response_time
FROM requests q LEFT JOIN responses a
    ON a.tenant_id = q.tenant_id AND a.request_event_id = q.request_event_id
    AND a.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY q.tenant_id, q.request_event_id ORDER BY a.event_time, a.response_event_id) = 1
