WITH firsts AS (
    SELECT occurred_at, tenant_id, min(msg_time) AS arrival, arrival > occurred_at + INTERVAL 4 HOUR AS late
    FROM {{parts/sightings}} GROUP BY occurred_at, tenant_id, event_id
)
SELECT tenant_id, date_trunc('hour', occurred_at) AS hour_start, count(*) AS sightings,
       count(*) FILTER (late) AS late_sightings, max(arrival) FILTER (late) AS last_arrival
FROM firsts GROUP BY ALL HAVING late_sightings > 0
