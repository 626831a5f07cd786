-- The call table after a merge. The enclosing query defines the relations calls_before and batch.
WITH partners AS (
    SELECT * FROM calls_before old
    WHERE EXISTS (SELECT 1 FROM batch new
                  WHERE new.tenant_id = old.tenant_id AND new.tool_call_id = old.tool_call_id
                    AND abs(epoch_us(new.occurred_at) - epoch_us(old.occurred_at)) <= 86400e6)
), members AS (
    SELECT *,
           CASE observed_by WHEN 'gateway' THEN event_id WHEN 'both' THEN gateway_event_id END AS gateway_side,
           tool_call_id IS NOT NULL
               AND count(DISTINCT event_id) FILTER (observed_by <> 'gateway') OVER pool <= 1
               AND count(DISTINCT gateway_side) OVER pool <= 1 AS one_call,
           row_number() OVER (pool ORDER BY observed_by = 'gateway', occurred_at, event_id,
                                            msg_time NULLS FIRST, message_id) AS place
    FROM (FROM batch UNION ALL BY NAME FROM partners)
    WINDOW pool AS (PARTITION BY tenant_id, tool_call_id)
), merged AS (
    SELECT tenant_id, tool_call_id,
           arg_min(COLUMNS(* EXCLUDE (tenant_id, tool_call_id, observed_by, gateway_event_id, msg_time,
                                      message_id, gateway_side, one_call, place)), place),
           arg_min_null(COLUMNS(['msg_time', 'message_id']), place),
           CASE WHEN count(DISTINCT observed_by) = 1 THEN any_value(observed_by) ELSE 'both' END AS observed_by,
           any_value(gateway_side) AS gateway_event_id
    FROM members WHERE one_call GROUP BY tenant_id, tool_call_id
), contenders AS (
    SELECT 0 AS precedence, * FROM calls_before
    ANTI JOIN (FROM members WHERE one_call AND message_id IS NULL) USING (occurred_at, tenant_id, event_id)
    UNION ALL BY NAME
    SELECT 1 AS precedence, * FROM merged
    UNION ALL BY NAME
    SELECT 2 AS precedence, * EXCLUDE (gateway_side, one_call, place)
    FROM (FROM members WHERE NOT one_call AND message_id IS NOT NULL)
    ANTI JOIN (FROM partners WHERE observed_by = 'both') USING (tenant_id, tool_call_id, gateway_event_id)
)
SELECT * EXCLUDE (precedence, msg_time, message_id) FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY occurred_at, tenant_id, event_id ORDER BY precedence, msg_time NULLS FIRST, message_id) = 1
