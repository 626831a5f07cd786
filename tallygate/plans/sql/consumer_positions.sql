WITH consumers(consumer_group, feed, pattern) AS (
    VALUES ('tallygate-activity', 'activity', 'app\.(activity|compliance)\..*'),
           ('tallygate-gateway-responses', 'gateway', 'gateway\.events\.v1'),
           ('tallygate-gateway-tool_calls', 'gateway', 'gateway\.events\.v1'),
           ('tallygate-gateway-catalogue', 'gateway', 'gateway\.events\.v1')
)
SELECT consumer_group, topic, partition_no, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, count(*) AS records,
       greatest(next_offset - first_offset - records, 0) AS lost_records, max(msg_time) AS last_arrival
FROM {{parts/envelopes}} JOIN consumers USING (feed)
WHERE topic SIMILAR TO pattern
GROUP BY consumer_group, topic, partition_no
