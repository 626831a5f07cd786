SELECT tenant_id, flow_id, ancestor AS step_id, sum(cost) FILTER (descendant = ancestor) AS own_usd,
       count(*) AS subtree_steps, sum(cost) AS subtree_usd
FROM (SELECT tenant_id, flow_id, step_id AS descendant, own_usd AS cost, unnest(path) AS ancestor
      FROM {{parts/rooted_steps}})
GROUP BY tenant_id, flow_id, ancestor
