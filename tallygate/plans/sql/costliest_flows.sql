WITH flows AS (
    SELECT tenant_id, flow_id, count(*) AS requests, sum(billed) AS billed_usd,
           billed_usd / nullif(sum(billed_usd) OVER (PARTITION BY tenant_id), 0) AS spend_share
    FROM {{parts/billed_responses}} GROUP BY tenant_id, flow_id
)
SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY round(billed_usd, 10) DESC, flow_id)::INT AS cost_rank
FROM flows WHERE flow_id <> '' AND billed_usd IS NOT NULL QUALIFY cost_rank <= 10
