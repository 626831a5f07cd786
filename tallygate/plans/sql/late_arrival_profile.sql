SELECT topic, event_type, count(*) AS messages, count(*) - count(delay) AS untimed,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 120e6) AS over_2_minutes,
       count(*) FILTER (delay > 14400e6) AS over_4_hours, count(*) FILTER (delay > 86400e6) AS over_24_hours,
       max(delay) / 1e6 AS max_lag_seconds
FROM (SELECT *, epoch_us(msg_time) - epoch_us(envelope_time) AS delay FROM {{parts/envelopes}} WHERE is_event)
GROUP BY ALL
