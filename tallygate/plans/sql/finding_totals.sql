WITH texts AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT 'tool_call' AS origin, tenant_id, findings FROM stored_tool_calls
          UNION ALL SELECT 'response', tenant_id, tags FROM stored_responses)
), entries AS (
    SELECT origin, tenant_id, entry.key AS category,
           last(CASE WHEN entry.type LIKE '%BIGINT' THEN try_cast(entry.value AS INT) END ORDER BY entry.id) AS found
    FROM texts, json_each(CASE WHEN try(json_type(findings)) = 'OBJECT' THEN findings END) entry
    GROUP BY row_no, origin, tenant_id, entry.key
)
SELECT origin, tenant_id, category, sum(found)::BIGINT AS finding_count, count(*) AS row_count
FROM entries WHERE found IS NOT NULL GROUP BY ALL
