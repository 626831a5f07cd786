SELECT event_time, tenant_id, event_id, event_type, subject, user_id, severity
FROM {{parts/activity_deliveries}} WHERE topic = 'app.activity.documents'
QUALIFY row_number() OVER (PARTITION BY event_time, tenant_id, event_id ORDER BY msg_time, message_id) = 1
