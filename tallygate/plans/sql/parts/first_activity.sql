SELECT * EXCLUDE (message_id, msg_time, topic) FROM {{parts/activity_deliveries}}
QUALIFY row_number() OVER (PARTITION BY event_time, tenant_id, event_id ORDER BY msg_time, message_id) = 1
