WITH ingested AS MATERIALIZED {{ingest_activity_events}}
FROM (WITH stored_activity AS (FROM ingested) FROM {{activity_hourly_rollup}})
