WITH counted AS (
    SELECT *, count(*) FILTER (workflow_drift)
                  OVER (PARTITION BY tenant_id, workflow_declared, workflow_inferred) AS votes
    FROM stored_responses WHERE workflow_declared IS NOT NULL
)
SELECT tenant_id, workflow_declared, count(*) AS declared, count(*) FILTER (workflow_drift) AS drifted,
       drifted / declared AS drift_rate,
       first(workflow_inferred ORDER BY votes DESC, workflow_inferred)
           FILTER (workflow_drift AND workflow_inferred IS NOT NULL) AS top_inferred
FROM counted GROUP BY tenant_id, workflow_declared
