SELECT * EXCLUDE (msg_time, topic) FROM {{parts/activity_deliveries}}
