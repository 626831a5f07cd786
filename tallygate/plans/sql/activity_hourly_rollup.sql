SELECT date_trunc('hour', event_time) AS hour_start, tenant_id, event_type, severity,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM stored_activity GROUP BY ALL
