WITH RECURSIVE links AS (
    SELECT tenant_id, token_id, user_id FROM stored_responses WHERE token_id <> '' AND user_id <> ''
    UNION SELECT tenant_id, token_id, user_id FROM stored_tool_calls WHERE token_id <> '' AND user_id <> ''
), reach AS (
    SELECT DISTINCT tenant_id, token_id, token_id AS reached FROM links
    UNION
    SELECT r.tenant_id, r.token_id, far.token_id FROM reach r
    JOIN links near ON near.tenant_id = r.tenant_id AND near.token_id = r.reached
    JOIN links far ON far.tenant_id = r.tenant_id AND far.user_id = near.user_id
)
SELECT r.tenant_id, r.token_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_tokens,
       count(DISTINCT user_id) AS cluster_users, count(*) FILTER (reached = r.token_id) AS direct_users
FROM reach r JOIN links l ON l.tenant_id = r.tenant_id AND l.token_id = r.reached
GROUP BY r.tenant_id, r.token_id
