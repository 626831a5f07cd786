WITH sized AS (
    SELECT tenant_id, conversation_id, row_number() OVER in_order AS turn,
           prompt_tokens::BIGINT + coalesce(cache_read_tokens, 0) + coalesce(cache_creation_tokens, 0) AS context,
           context - lag(context) OVER in_order AS jump
    FROM stored_responses WHERE conversation_id <> '' AND prompt_tokens IS NOT NULL
    WINDOW in_order AS (PARTITION BY tenant_id, conversation_id ORDER BY event_time, response_event_id)
)
SELECT tenant_id, conversation_id, count(*) AS turns, arg_min(context, turn) AS first_context,
       arg_max(context, turn) AS last_context, max(context) AS peak_context, max(jump) AS largest_jump,
       count(*) FILTER (jump > 0) AS growing_turns
FROM sized GROUP BY ALL HAVING turns > 1
