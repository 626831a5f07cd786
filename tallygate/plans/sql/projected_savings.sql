SELECT tenant_id, date_trunc('week', event_time)::DATE AS week_start, count(*) AS requests,
       coalesce(sum(total_cost_usd), 0) AS cost_usd,
       coalesce(sum(filled.projected_direct_payload_waste_usd), 0) AS direct_usd,
       coalesce(sum(filled.induced_output_waste_estimated_usd), 0) AS induced_usd,
       coalesce(sum(filled.genuine_post_model_waste_usd), 0) AS genuine_usd,
       coalesce(sum(filled.projected_reduction_relevance_usd), 0) AS relevance_usd,
       coalesce(sum(filled.projected_reduction_slm_usd), 0) AS slm_usd,
       coalesce(sum(filled.projected_reduction_combined_usd), 0) AS combined_usd,
       (direct_usd + induced_usd + genuine_usd) / nullif(cost_usd, 0) AS waste_share
FROM {{backfill_promoted_columns}} filled
JOIN {{parts/response_history}} USING (origin, event_time, tenant_id, response_event_id)
WHERE filled.reduction_mode IS NOT NULL GROUP BY tenant_id, week_start
