WITH unused AS (
    SELECT offered_by AS tenant_id, tool_name, true AS idle FROM {{never_called_tools}}
    WHERE observed_by = 'gateway'
), hours AS (
    SELECT tenant_id, snapshot_at, coalesce(sum(schema_bytes), 0) AS offered,
           coalesce(sum(schema_bytes) FILTER (idle), 0) AS wasted, count(idle) AS idle_tools
    FROM stored_catalogue LEFT JOIN unused USING (tenant_id, tool_name)
    WHERE observed_by = 'gateway' AND tenant_id IS NOT NULL GROUP BY ALL
)
SELECT tenant_id, snapshot_at::DATE AS event_date, count(*) AS hours,
       max(idle_tools) AS peak_unused_tools, avg(offered) AS mean_offered_bytes,
       avg(wasted) AS mean_unused_bytes, sum(wasted) / nullif(sum(offered), 0) AS unused_share
FROM hours GROUP BY ALL
