WITH declared(family, parent_path, kind, names) AS (
    VALUES ('response', '$', 'time', 'time'),
           ('response', '$.data', 'int', 'http_status'),
           ('response', '$.data', 'boolean', 'workflow_drift agent_context.agent_drift'),
           ('response', '$.data.event_timestamps', 'time', 'request_received_at response_complete_at'),
           ('response', '$.data', 'int', 'event_timestamps.end_to_end_ms agent_context.flow_step_seq'),
           ('response', '$.data.token_accounting', 'int', 'prompt_tokens completion_tokens total_tokens
               cache_creation_tokens cache_read_tokens'),
           ('response', '$.data.token_accounting', 'double', 'input_cost_usd output_cost_usd total_cost_usd
               cache_creation_cost_usd cache_read_cost_usd cache_aware_total_cost_usd
               projected_direct_payload_waste_usd projected_reduction_relevance_usd projected_reduction_slm_usd
               projected_reduction_combined_usd induced_output_waste_estimated_usd genuine_post_model_waste_usd
               context_efficiency_ratio'),
           ('response', '$.data.assurance', 'int', 'inbound_count outbound_count nist_secure_resilient
               nist_privacy_enhanced nist_valid_reliable nist_safe'),
           ('response', '$.data.clear_scores', 'int', 'composite cost latency efficacy assurance reliability'),
           ('tool_call', '$', 'time', 'time data.occurred_at'),
           ('tool_call', '$.data', 'int', 'duration_ms round_trip_ms result_tokens_est'),
           ('tool_call', '$.data', 'bigint', 'result_bytes reduced_bytes'),
           ('tool_call', '$.data', 'boolean', 'scan_skipped')
), fields AS (
    SELECT family, kind, parent_path || '.' || unnest(regexp_split_to_array(names, '\s+')) AS field_path
    FROM declared
), present AS (
    SELECT family, field_path, message_id, json_type(doc, field_path) AS found, doc ->> field_path AS written,
           CASE kind
               WHEN 'boolean' THEN found = 'BOOLEAN'
               WHEN 'double' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN 'int' THEN found LIKE '%BIGINT' AND try_cast(written AS INT) IS NOT NULL
               WHEN 'bigint' THEN found LIKE '%BIGINT' AND try_cast(written AS BIGINT) IS NOT NULL
               ELSE found LIKE '%BIGINT' OR try_cast(written AS TIMESTAMPTZ) IS NOT NULL
                   AND written SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)' END AS fits
    FROM {{parts/gateway_events}} JOIN fields USING (family) WHERE found <> 'NULL'
)
SELECT family, field_path, count(*) AS present_count, count(*) FILTER (NOT fits) AS mistyped_count,
       min(message_id) FILTER (NOT fits) AS first_message_id
FROM present GROUP BY ALL HAVING mistyped_count > 0
