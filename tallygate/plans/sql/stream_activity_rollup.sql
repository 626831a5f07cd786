SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, tenant_id, event_type,
       count(*) AS event_count, count(*) FILTER (severity IN ('error', 'high', 'critical')) AS severe_count
FROM {{parts/first_activity}} GROUP BY ALL
