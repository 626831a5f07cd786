SELECT *, coalesce(cache_aware_total_cost_usd, total_cost_usd) AS billed FROM stored_responses
