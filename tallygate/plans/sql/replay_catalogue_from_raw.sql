WITH lists AS (
    SELECT origin, event_time, tenant_id, response_event_id,
           try(raw_json::JSON) -> '$.data.tools_offered[*]' AS tools
    FROM {{parts/response_history}} WHERE trim(tenant_id, ' ') <> ''
), elements AS (
    SELECT *, unnest(tools) AS tool, generate_subscripts(tools, 1) AS position FROM lists
    WHERE len(list_filter(tools, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
), offers AS (
    SELECT date_trunc('hour', event_time) AS snapshot_at, tenant_id, tool ->> 'name' AS tool_name,
           first(CASE WHEN json_type(tool -> 'schema_bytes') = 'UBIGINT' THEN try_cast(tool -> 'schema_bytes' AS INT) END
                 ORDER BY event_time, response_event_id, origin, position) AS schema_bytes
    FROM elements WHERE trim(tool_name, ' ') <> '' GROUP BY ALL
)
FROM offers ANTI JOIN (FROM stored_catalogue WHERE observed_by = 'gateway' AND server_id IS NULL)
    USING (snapshot_at, tenant_id, tool_name)
