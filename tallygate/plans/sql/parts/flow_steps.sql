SELECT tenant_id, flow_id, step_id,
       first(parent_step_id ORDER BY event_time, response_event_id) AS parent,
       coalesce(sum(billed), 0) AS own_usd,
       sum(greatest(coalesce(end_to_end_ms, 0), 0))::BIGINT AS latency
FROM {{parts/billed_responses}} WHERE flow_id <> '' AND step_id IS NOT NULL GROUP BY ALL
