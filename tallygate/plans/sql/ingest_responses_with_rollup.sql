WITH ingested AS MATERIALIZED {{ingest_response_metrics}}
FROM (WITH stored_responses AS (FROM ingested) FROM {{response_hourly_rollup}})
