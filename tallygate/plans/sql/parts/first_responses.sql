SELECT * EXCLUDE (message_id, msg_time, waste_usd, over_bound)
FROM {{parts/response_deliveries}} WHERE NOT over_bound
QUALIFY row_number() OVER (
    PARTITION BY event_time, tenant_id, response_event_id ORDER BY msg_time, message_id) = 1
