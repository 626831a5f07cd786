SELECT message_id, msg_time, topic, event_id, event_time,
       coalesce(doc ->> 'tenantid', '') AS tenant_id,
       doc ->> 'source' AS event_source, event_type, doc ->> 'subject' AS subject,
       doc ->> 'spaceid' AS space_id, doc ->> 'userid' AS user_id,
       doc ->> 'requestid' AS request_id, doc ->> 'severity' AS severity,
       CASE WHEN json_type(doc -> 'frameworks') = 'ARRAY'
            THEN list_filter(doc ->> '$.frameworks[*]', lambda name: name IS NOT NULL) END AS frameworks,
       CASE WHEN json_valid(doc ->> 'data') THEN doc ->> 'data' END AS payload,
       raw_json
FROM {{parts/envelopes}}
WHERE feed = 'activity' AND is_event AND event_id IS NOT NULL
  AND topic SIMILAR TO 'app\.(activity|compliance)\..*'
