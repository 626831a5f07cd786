WITH declared(family, parent_path, names) AS (
    SELECT unnest(['response', 'tool_call', 'tool_catalogue']), '$',
           'specversion type source id datacontenttype time data'
    UNION ALL VALUES
    ('response', '$.data', 'request_event_id tenant_id account_id vendor model workflow source_app
        response_event_id auth_token_id token_owner_sub status finish_reason experiment_id experiment_variant
        workflow_declared workflow_declared_op workflow_inferred otel_map_version workflow_drift http_status
        tools_offered event_timestamps token_accounting assurance clear_scores agent_context'),
    ('response', '$.data.event_timestamps', 'request_received_at response_complete_at end_to_end_ms'),
    ('response', '$.data.token_accounting', 'model_pricing_version reduction_mode prompt_tokens
        completion_tokens total_tokens cache_creation_tokens cache_read_tokens input_cost_usd output_cost_usd
        total_cost_usd cache_creation_cost_usd cache_read_cost_usd cache_aware_total_cost_usd
        projected_direct_payload_waste_usd projected_reduction_relevance_usd projected_reduction_slm_usd
        projected_reduction_combined_usd induced_output_waste_estimated_usd genuine_post_model_waste_usd
        context_efficiency_ratio'),
    ('response', '$.data.assurance', 'inbound_count outbound_count nist_secure_resilient
        nist_privacy_enhanced nist_valid_reliable nist_safe tag_findings'),
    ('response', '$.data.clear_scores', 'composite cost latency efficacy assurance reliability'),
    ('response', '$.data.agent_context', 'agent_id agent_name user_id conversation_id flow_id principal_id
        client_ip identity_source step_id parent_step_id agent_declared agent_inferred drift_source
        flow_step_seq agent_drift'),
    ('tool_call', '$.data', 'tenant_id token_id owner_sub user_id agent_id source_app flow_id step_id
        tool_call_id tool_name server_id observed_by outcome duration_ms round_trip_ms result_tokens_est
        result_bytes reduced_bytes scan_skipped occurred_at findings'),
    ('tool_catalogue', '$.data', 'snapshot_at server_id observed_by tenant_id tools')
), found AS (
    SELECT family, parent_path, names, msg_time, unnest(list_distinct(json_keys(doc, parent_path))) AS key_name
    FROM {{parts/gateway_events}} JOIN declared USING (family)
)
SELECT family, parent_path, key_name, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM found WHERE key_name NOT IN regexp_split_to_array(names, '\s+') GROUP BY ALL
