SELECT tenant_id, drift_source, count(*) AS declared, count(*) FILTER (agent_drift) AS drifted,
       drifted / declared AS drift_rate, count(DISTINCT agent_declared) FILTER (agent_drift) AS drifted_agents
FROM stored_responses WHERE agent_declared IS NOT NULL GROUP BY tenant_id, drift_source
