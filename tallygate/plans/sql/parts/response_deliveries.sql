-- Every response event that has a key, with its waste and whether that breaks the cost bound.
WITH blocks AS (
    SELECT *, body -> 'token_accounting' AS costs, body -> 'assurance' AS checks,
           body -> 'clear_scores' AS scores, body -> 'agent_context' AS agent
    FROM {{parts/gateway_events}} WHERE family = 'response'
), untyped AS (
    SELECT message_id, msg_time, event_time, raw_json,
           unnest(json_transform(body, '{
               "response_event_id": "VARCHAR", "request_event_id": "VARCHAR", "tenant_id": "VARCHAR",
               "account_id": "VARCHAR", "vendor": "VARCHAR", "model": "VARCHAR", "workflow": "VARCHAR",
               "source_app": "VARCHAR", "experiment_id": "VARCHAR", "experiment_variant": "VARCHAR",
               "status": "VARCHAR", "finish_reason": "VARCHAR", "workflow_declared": "VARCHAR",
               "workflow_declared_op": "VARCHAR", "workflow_inferred": "VARCHAR",
               "otel_map_version": "VARCHAR", "http_status": "JSON", "workflow_drift": "JSON"}')),
           unnest(json_transform(costs, '{
               "model_pricing_version": "VARCHAR", "reduction_mode": "VARCHAR",
               "prompt_tokens": "JSON", "completion_tokens": "JSON", "total_tokens": "JSON",
               "cache_creation_tokens": "JSON", "cache_read_tokens": "JSON", "total_cost_usd": "JSON",
               "cache_creation_cost_usd": "JSON", "cache_read_cost_usd": "JSON",
               "cache_aware_total_cost_usd": "JSON", "projected_direct_payload_waste_usd": "JSON",
               "projected_reduction_relevance_usd": "JSON", "projected_reduction_slm_usd": "JSON",
               "projected_reduction_combined_usd": "JSON", "induced_output_waste_estimated_usd": "JSON",
               "genuine_post_model_waste_usd": "JSON", "context_efficiency_ratio": "JSON"}')),
           unnest(json_transform(agent, '{
               "agent_id": "VARCHAR", "agent_name": "VARCHAR", "user_id": "VARCHAR",
               "conversation_id": "VARCHAR", "flow_id": "VARCHAR", "principal_id": "VARCHAR",
               "client_ip": "VARCHAR", "identity_source": "VARCHAR", "step_id": "VARCHAR",
               "parent_step_id": "VARCHAR", "agent_declared": "VARCHAR", "agent_inferred": "VARCHAR",
               "drift_source": "VARCHAR", "flow_step_seq": "JSON", "agent_drift": "JSON"}')),
           unnest(json_transform(checks, '{
               "nist_secure_resilient": "JSON", "nist_privacy_enhanced": "JSON",
               "nist_valid_reliable": "JSON", "nist_safe": "JSON"}')),
           checks -> 'inbound_count' AS assurance_inbound_count,
           checks -> 'outbound_count' AS assurance_outbound_count,
           scores -> 'composite' AS clear_composite, scores -> 'cost' AS clear_cost,
           scores -> 'latency' AS clear_latency, scores -> 'efficacy' AS clear_efficacy,
           scores -> 'assurance' AS clear_assurance, scores -> 'reliability' AS clear_reliability,
           body -> '$.event_timestamps.end_to_end_ms' AS end_to_end_ms,
           CASE WHEN (body ->> 'auth_token_id') SIMILAR TO '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
                THEN lower(body ->> 'auth_token_id') END AS token_id,
           nullif(body ->> 'token_owner_sub', '') AS owner_sub,
           nullif((checks -> 'tag_findings')::VARCHAR, 'null') AS tags
    FROM blocks
), typed AS (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_(tokens|count|ms|seq|status|usd|ratio|drift)|(clear|nist)_.*'),
           CASE WHEN json_type(COLUMNS('^(.*_(tokens|count|ms|seq|status)|(clear|nist)_.*)$')) LIKE '%BIGINT'
                THEN try_cast(COLUMNS('^(.*_(tokens|count|ms|seq|status)|(clear|nist)_.*)$') AS INT) END,
           CASE WHEN json_type(COLUMNS('_(usd|ratio)$')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN COLUMNS('_(usd|ratio)$')::DOUBLE END,
           CASE WHEN json_type(COLUMNS('_drift$')) = 'BOOLEAN' THEN COLUMNS('_drift$')::BOOLEAN END
    FROM untyped
)
SELECT *,
       coalesce(projected_direct_payload_waste_usd, 0) + coalesce(induced_output_waste_estimated_usd, 0)
           + coalesce(genuine_post_model_waste_usd, 0) AS waste_usd,
       waste_usd > coalesce(total_cost_usd, 0) + 1e-9 AS over_bound
FROM typed WHERE tenant_id IS NOT NULL AND response_event_id IS NOT NULL
