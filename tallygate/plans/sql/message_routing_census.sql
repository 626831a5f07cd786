SELECT topic, event_type,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN is_event THEN 'event' ELSE 'bad_version' END AS verdict,
       count(*) AS messages, min(event_time) AS first_time, max(event_time) AS last_time
FROM {{parts/envelopes}} GROUP BY ALL
