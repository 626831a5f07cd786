SELECT event_type, event_id, count(*) AS deliveries, count(DISTINCT msg_value) AS distinct_bodies,
       count(DISTINCT event_time) AS distinct_times, min(msg_time) AS first_arrival, max(msg_time) AS last_arrival
FROM {{parts/gateway_events}} WHERE event_type IS NOT NULL AND event_id IS NOT NULL
GROUP BY ALL HAVING deliveries > 1
