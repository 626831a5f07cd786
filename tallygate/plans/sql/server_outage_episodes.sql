WITH timeline AS (
    SELECT *, outcome IN ('timeout', 'unreachable') AS down, row_number() OVER in_order AS place,
           count(*) FILTER (NOT down) OVER in_order AS run, lead(occurred_at) OVER in_order AS next_time
    FROM stored_tool_calls WHERE server_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY server_id ORDER BY occurred_at, tenant_id, event_id)
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY run) AS episode_no,
       min(occurred_at) AS first_time, max(occurred_at) AS last_time, count(*) AS calls,
       count(DISTINCT tenant_id) AS tenants, last(next_time ORDER BY place) AS recovered_at
FROM timeline WHERE down GROUP BY server_id, run HAVING calls >= 3
