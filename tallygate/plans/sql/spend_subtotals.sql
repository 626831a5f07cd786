SELECT tenant_id, grouping(vendor, model, workflow, source_app)::INT AS rolled_up,
       vendor, model, workflow, source_app, count(*) AS requests,
       sum(total_tokens)::BIGINT AS total_tokens, sum(billed) AS billed_usd
FROM {{parts/billed_responses}} GROUP BY tenant_id, CUBE (vendor, model, workflow, source_app)
