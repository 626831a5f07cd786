WITH classed AS (
    SELECT tenant_id, event_time,
           CASE WHEN over_bound THEN 'rejected'
                WHEN known THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY event_time, tenant_id, response_event_id, over_bound
                                        ORDER BY msg_time, message_id) > 1 THEN 'repeated'
                ELSE 'inserted' END AS fate
    FROM {{parts/response_deliveries}}
    LEFT JOIN (SELECT event_time, tenant_id, response_event_id, true AS known FROM stored_responses)
        USING (event_time, tenant_id, response_event_id)
)
SELECT tenant_id, event_time::DATE AS event_date, count(*) AS messages,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'inserted') AS inserted
FROM classed GROUP BY ALL
