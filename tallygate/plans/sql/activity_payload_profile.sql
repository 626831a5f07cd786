WITH entries AS (
    SELECT event_type, tenant_id, entry.key AS key_name, arg_max(entry.type, entry.id) AS found
    FROM stored_activity,
         json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) entry
    GROUP BY event_time, tenant_id, event_id, event_type, entry.key
)
SELECT event_type, key_name,
       CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS value_kind,
       count(*) AS event_count, count(DISTINCT tenant_id) AS tenant_count
FROM entries GROUP BY ALL
