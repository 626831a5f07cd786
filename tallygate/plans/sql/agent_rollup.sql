SELECT tenant_id, agent_id,
       last(agent_name ORDER BY event_time, response_event_id) FILTER (agent_name IS NOT NULL) AS agent_name,
       count(*) AS requests, count(DISTINCT flow_id) AS flows, sum(total_tokens)::BIGINT AS total_tokens,
       sum(billed) AS billed_usd, avg(clear_composite) AS mean_clear_composite, max(event_time) AS last_seen
FROM {{parts/billed_responses}} WHERE agent_id IS NOT NULL GROUP BY ALL
