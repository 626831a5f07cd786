-- The usual rules, over messages in which the camel-case keys have filled the usual ones.
WITH sent AS (
    SELECT *, try(decode(msg_value)) AS original,
           CASE WHEN try(json_type(original)) = 'OBJECT' THEN original::JSON END AS doc
    FROM gateway_messages
), gateway_messages AS (
    SELECT * EXCLUDE (original, doc) REPLACE (encode(json_merge_patch(doc, json_object(
        'specversion', coalesce(doc ->> 'specversion', doc ->> 'specVersion'),
        'data', json_object(
            'tenant_id', coalesce(doc ->> '$.data.tenant_id', doc ->> '$.data.tenantId'),
            'finish_reason', coalesce(doc ->> '$.data.finish_reason', doc ->> '$.data.finishReason'))
    ))::VARCHAR) AS msg_value)
    FROM sent WHERE doc IS NOT NULL
), accepted AS (
    FROM {{parts/response_deliveries}} WHERE NOT over_bound
    QUALIFY row_number() OVER (
        PARTITION BY event_time, tenant_id, response_event_id ORDER BY msg_time, message_id) = 1
)
SELECT event_time, tenant_id, response_event_id, account_id, token_id, model, status, finish_reason,
       completion_tokens, total_cost_usd, original AS raw_json
FROM accepted JOIN sent USING (message_id)
