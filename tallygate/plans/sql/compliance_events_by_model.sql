WITH owned AS (
    SELECT r.event_time, r.tenant_id, r.response_event_id, a.severity, true AS raised
    FROM stored_activity a JOIN stored_responses r ON r.tenant_id = a.tenant_id AND r.request_event_id = a.request_id
    WHERE starts_with(a.event_type, 'com.example.compliance.')
    QUALIFY row_number() OVER (
        PARTITION BY a.event_time, a.tenant_id, a.event_id ORDER BY r.event_time, r.response_event_id) = 1
)
SELECT tenant_id, model, source_app, count(DISTINCT (event_time, response_event_id)) AS requests,
       count(DISTINCT (event_time, response_event_id)) FILTER (raised) AS flagged_requests,
       count(raised) AS event_count, count(*) FILTER (severity IN ('high', 'critical')) AS severe_events
FROM stored_responses LEFT JOIN owned USING (event_time, tenant_id, response_event_id) GROUP BY ALL
