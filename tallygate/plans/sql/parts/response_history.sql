SELECT 'stored' AS origin, * FROM stored_responses
UNION ALL BY NAME SELECT 'legacy' AS origin, * FROM legacy_responses
