SELECT message_id, event_time, tenant_id, response_event_id, model, total_cost_usd, waste_usd,
       waste_usd - coalesce(total_cost_usd, 0) AS excess_usd
FROM {{parts/response_deliveries}} WHERE over_bound
