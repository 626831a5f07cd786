-- Every message of both feeds. doc is null unless the message is one JSON object.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS raw_json
    FROM (SELECT 'gateway' AS feed, * FROM gateway_messages
          UNION ALL SELECT 'activity', * FROM activity_messages)
), documents AS (
    SELECT *, CASE WHEN try(json_type(raw_json)) = 'OBJECT' THEN raw_json::JSON END AS doc FROM texts
)
SELECT *,
       coalesce((doc ->> 'specversion') = '1.0', false) AS is_event,
       doc ->> 'type' AS event_type,
       regexp_extract(event_type, '^com\.example\.gateway\.(\w+)\.v1$', 1) AS family,
       doc ->> 'id' AS event_id,
       doc -> 'data' AS body,
       CASE WHEN json_type(doc -> 'time') LIKE '%BIGINT' THEN try(to_timestamp((doc ->> 'time')::BIGINT))
            WHEN (doc ->> 'time') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(doc ->> 'time' AS TIMESTAMPTZ) END AS envelope_time,
       coalesce(envelope_time, msg_time) AS event_time
FROM documents
