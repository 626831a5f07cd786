SELECT tenant_id, event_time::DATE AS event_date, vendor, model, count(*) AS requests,
       sum(total_tokens)::BIGINT AS total_tokens,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd)) AS billed_usd
FROM {{parts/first_responses}} GROUP BY ALL
