SELECT tenant_id, experiment_id, experiment_variant, count(*) AS requests,
       count(*) FILTER (status = 'success') / count(*) AS success_rate, avg(clear_composite) AS mean_clear_composite,
       avg(end_to_end_ms) AS mean_latency_ms, avg(billed) AS mean_billed_usd
FROM {{parts/billed_responses}} WHERE experiment_id IS NOT NULL GROUP BY ALL
