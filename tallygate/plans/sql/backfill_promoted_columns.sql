WITH history AS {{parts/response_history}},
untyped AS (
    SELECT origin, event_time, tenant_id, response_event_id,
           unnest(json_transform(body, '{
               "workflow_declared": "VARCHAR", "workflow_declared_op": "VARCHAR", "workflow_inferred": "VARCHAR",
               "otel_map_version": "VARCHAR", "workflow_drift": "JSON"}')),
           unnest(json_transform(body -> 'agent_context', '{
               "agent_declared": "VARCHAR", "agent_inferred": "VARCHAR", "drift_source": "VARCHAR",
               "agent_drift": "JSON"}')),
           unnest(json_transform(body -> 'token_accounting', '{
               "reduction_mode": "VARCHAR", "projected_direct_payload_waste_usd": "JSON",
               "projected_reduction_relevance_usd": "JSON", "projected_reduction_slm_usd": "JSON",
               "projected_reduction_combined_usd": "JSON", "induced_output_waste_estimated_usd": "JSON",
               "genuine_post_model_waste_usd": "JSON", "context_efficiency_ratio": "JSON",
               "model_pricing_version": "VARCHAR", "cache_creation_tokens": "JSON", "cache_read_tokens": "JSON",
               "cache_creation_cost_usd": "JSON", "cache_read_cost_usd": "JSON",
               "cache_aware_total_cost_usd": "JSON"}'))
    FROM (SELECT *, try(raw_json::JSON) -> 'data' AS body FROM history)
), from_raw AS (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_(tokens|usd|ratio|drift)'),
           CASE WHEN json_type(COLUMNS('_tokens$')) LIKE '%BIGINT' THEN try_cast(COLUMNS('_tokens$') AS INT) END,
           CASE WHEN json_type(COLUMNS('_(usd|ratio)$')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN COLUMNS('_(usd|ratio)$')::DOUBLE END,
           CASE WHEN json_type(COLUMNS('_drift$')) = 'BOOLEAN' THEN COLUMNS('_drift$')::BOOLEAN END
    FROM untyped
), both_versions AS (
    SELECT origin, event_time, tenant_id, response_event_id, preference,
           COLUMNS('^(workflow_|otel_|agent_(declared|inferred|drift)|drift_|reduction_|projected_|induced_|genuine_|context_|model_pricing|cache_)')
    FROM (SELECT 0 AS preference, * FROM history UNION ALL BY NAME SELECT 1 AS preference, * FROM from_raw)
), filled AS (
    SELECT origin, event_time, tenant_id, response_event_id,
           arg_min(COLUMNS(* EXCLUDE (origin, event_time, tenant_id, response_event_id)), preference)
    FROM both_versions GROUP BY origin, event_time, tenant_id, response_event_id
)
SELECT new.* EXCLUDE (preference),
       (len(json_keys(json_merge_patch('{}', to_json(new))))
           - len(json_keys(json_merge_patch('{}', to_json(old)))))::INT AS filled_count
FROM filled new JOIN both_versions old USING (origin, event_time, tenant_id, response_event_id, preference)
