SELECT tenant_id, flow_id, step_id, path[1] AS root_step_id, (len(path) - 1)::INT AS depth,
       CASE orphaned WHEN true THEN 'orphaned' WHEN false THEN 'rooted' ELSE 'cyclic' END AS lineage
FROM {{parts/flow_steps}} LEFT JOIN {{parts/rooted_steps}} USING (tenant_id, flow_id, step_id)
