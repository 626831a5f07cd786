SELECT * REPLACE ('stored_' || target_table AS target_table) FROM {{gateway_topic_fan_out}}
UNION ALL
SELECT 'stored_activity', tenant_id, event_time::DATE, count(*), min(event_time), max(event_time)
FROM {{parts/first_activity}} GROUP BY ALL
