WITH listed AS {{parts/server_listings}},
pairs AS (
    SELECT server_id, snapshot_at, lag(snapshot_at) OVER (PARTITION BY server_id ORDER BY snapshot_at) AS previous_at
    FROM listed GROUP BY server_id, snapshot_at QUALIFY previous_at IS NOT NULL
), older AS (
    SELECT pairs.*, tool_name, schema_bytes AS old_bytes, true AS was_listed
    FROM pairs JOIN listed ON listed.server_id = pairs.server_id AND listed.snapshot_at = previous_at
), newer AS (
    SELECT pairs.*, tool_name, schema_bytes AS new_bytes, true AS is_listed
    FROM pairs JOIN listed USING (server_id, snapshot_at)
)
SELECT * EXCLUDE (was_listed, is_listed),
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
            WHEN old_bytes <> new_bytes THEN 'resized' END AS change_kind
FROM older FULL JOIN newer USING (server_id, snapshot_at, previous_at, tool_name)
WHERE change_kind IS NOT NULL
