SELECT vendor, model, model_pricing_version, count(*) AS requests,
       count(cache_aware_total_cost_usd) AS cached_requests, sum(total_cost_usd) AS legacy_usd,
       sum(billed) AS billed_usd, sum(cache_aware_total_cost_usd - coalesce(total_cost_usd, 0)) AS gap_usd,
       count(*) FILTER (abs(cache_aware_total_cost_usd - (coalesce(total_cost_usd, 0)
           + coalesce(cache_read_cost_usd, 0) + coalesce(cache_creation_cost_usd, 0))) >= 1e-9) AS identity_breaks
FROM {{parts/billed_responses}} GROUP BY ALL
