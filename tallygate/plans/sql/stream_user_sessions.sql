WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY tenant_id, user_id ORDER BY event_time) AS gap
    FROM {{parts/first_activity}} WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY tenant_id, user_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT tenant_id, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(DISTINCT event_type) AS type_count
FROM numbered GROUP BY tenant_id, user_id, session_no
