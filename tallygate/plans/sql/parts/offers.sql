WITH listings AS (
    SELECT message_id, msg_time, family, family = 'tool_catalogue' AS listed,
           CASE WHEN listed AND (body ->> 'snapshot_at') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
                THEN try_cast(body ->> 'snapshot_at' AS TIMESTAMPTZ) END AS stated_at,
           event_time, body ->> 'server_id' AS server, body ->> 'tenant_id' AS tenant,
           CASE WHEN listed THEN body ->> 'observed_by' ELSE 'gateway' END AS observed_by,
           CASE WHEN listed THEN body -> '$.tools[*]' ELSE body -> '$.tools_offered[*]' END AS tools
    FROM {{parts/gateway_events}} WHERE family IN ('tool_catalogue', 'response')
), elements AS (
    SELECT *, unnest(tools) AS tool, generate_subscripts(tools, 1) - 1 AS position FROM listings
    WHERE len(list_filter(tools, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
)
SELECT message_id, msg_time, family, position, observed_by,
       date_trunc('hour', coalesce(stated_at, event_time)) AS snapshot_at,
       CASE WHEN observed_by = 'proxy' AND trim(server, ' ') <> '' THEN server END AS server_id,
       CASE WHEN trim(tenant, ' ') <> '' THEN tenant END AS tenant_id,
       tool ->> 'name' AS tool_name,
       CASE WHEN json_type(tool -> 'schema_bytes') = 'UBIGINT'
            THEN try_cast(tool -> 'schema_bytes' AS INT) END AS schema_bytes
FROM elements
WHERE trim(tool_name, ' ') <> ''
  AND (observed_by = 'proxy' AND server_id IS NOT NULL OR observed_by = 'gateway' AND tenant_id IS NOT NULL)
