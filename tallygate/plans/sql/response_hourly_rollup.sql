SELECT date_trunc('hour', event_time) AS hour_start, tenant_id, vendor, model, workflow, source_app,
       count(*) AS requests, count(*) FILTER (http_status >= 400) AS errors,
       sum(prompt_tokens)::BIGINT AS prompt_tokens, sum(completion_tokens)::BIGINT AS completion_tokens,
       sum(billed) AS billed_usd, avg(COLUMNS('^clear_.*')) AS "mean_\0",
       quantile_cont(end_to_end_ms::DOUBLE, 0.5) AS p50_ms, quantile_cont(end_to_end_ms::DOUBLE, 0.95) AS p95_ms
FROM {{parts/billed_responses}} GROUP BY ALL
