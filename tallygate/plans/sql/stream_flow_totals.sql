SELECT tenant_id, flow_id, count(*) AS requests, sum(total_tokens)::BIGINT AS total_tokens,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd)) AS billed_usd,
       min(event_time) AS first_time, max(event_time) AS last_time,
       last(status ORDER BY event_time, response_event_id) AS last_status
FROM {{parts/first_responses}} WHERE flow_id <> '' GROUP BY ALL
