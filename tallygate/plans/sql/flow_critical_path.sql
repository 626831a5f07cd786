SELECT tenant_id, flow_id, step_id AS last_step_id, len(path) AS path_steps, path_ms,
       (sum(latency) OVER (PARTITION BY tenant_id, flow_id))::BIGINT AS total_ms
FROM {{parts/rooted_steps}}
QUALIFY row_number() OVER (PARTITION BY tenant_id, flow_id ORDER BY path_ms DESC, step_id) = 1
