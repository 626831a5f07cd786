SELECT tenant_id, framework, severity, count(*) AS event_count, count(DISTINCT subject) AS subject_count,
       count(DISTINCT user_id) AS user_count, max(event_time) AS last_time
FROM (SELECT *, unnest(list_distinct(frameworks)) AS framework FROM stored_activity)
WHERE framework IS NOT NULL GROUP BY ALL
