SELECT occurred_at, tenant_id, event_id,
       CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       CASE WHEN new IS NULL THEN old.tool_call_id ELSE new.tool_call_id END AS tool_call_id,
       old.observed_by AS old_observed_by, old.outcome AS old_outcome,
       new.observed_by AS new_observed_by, new.outcome AS new_outcome
FROM (SELECT occurred_at, tenant_id, event_id, t AS old FROM stored_tool_calls t)
FULL JOIN (SELECT occurred_at, tenant_id, event_id, t AS new FROM {{ingest_tool_calls}} t)
    USING (occurred_at, tenant_id, event_id)
WHERE old IS DISTINCT FROM new
