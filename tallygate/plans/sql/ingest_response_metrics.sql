FROM stored_responses
UNION ALL BY NAME
FROM {{parts/first_responses}} ANTI JOIN stored_responses USING (event_time, tenant_id, response_event_id)
