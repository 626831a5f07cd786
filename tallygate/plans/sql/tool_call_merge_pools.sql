WITH batch AS (FROM {{parts/sightings}} WHERE tool_call_id IS NOT NULL),
partners AS (
    SELECT old.* FROM stored_tool_calls old SEMI JOIN batch new
        ON new.tenant_id = old.tenant_id AND new.tool_call_id = old.tool_call_id
        AND abs(epoch_us(new.occurred_at) - epoch_us(old.occurred_at)) <= 86400e6
)
SELECT tenant_id, tool_call_id, count(message_id) AS sightings,
       count(*) - count(message_id) AS stored_partners,
       CASE WHEN count(DISTINCT m.observed_by) = 1 THEN any_value(m.observed_by) ELSE 'both' END AS observed_by,
       count(DISTINCT event_id) FILTER (m.observed_by <> 'gateway') <= 1
           AND count(DISTINCT CASE m.observed_by WHEN 'gateway' THEN event_id
                                                 WHEN 'both' THEN gateway_event_id END) <= 1 AS mergeable
FROM (FROM batch UNION ALL BY NAME FROM partners) m GROUP BY tenant_id, tool_call_id
