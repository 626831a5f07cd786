FROM stored_activity
UNION ALL BY NAME
FROM {{parts/first_activity}} ANTI JOIN stored_activity USING (event_time, tenant_id, event_id)
