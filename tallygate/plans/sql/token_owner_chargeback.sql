WITH uses AS (
    SELECT tenant_id, event_time, owner_sub, token_id, response_event_id, billed FROM {{parts/billed_responses}}
    UNION ALL BY NAME SELECT tenant_id, occurred_at AS event_time, owner_sub, token_id, outcome FROM stored_tool_calls
), owners AS (
    SELECT tenant_id, date_trunc('month', event_time)::DATE AS month_start, owner_sub,
           count(response_event_id) AS requests, count(outcome) AS tool_calls,
           count(DISTINCT token_id) AS auth_tokens, coalesce(sum(billed), 0) AS billed_usd
    FROM uses GROUP BY ALL
)
SELECT *, billed_usd / nullif(sum(billed_usd) OVER (PARTITION BY tenant_id, month_start), 0) AS spend_share
FROM owners
