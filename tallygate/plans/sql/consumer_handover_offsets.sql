WITH consumers(consumer_group, pattern) AS (
    VALUES ('tallygate-activity', 'app\.(activity|compliance)\..*'),
           ('tallygate-gateway-responses', 'gateway\.events\.v1'),
           ('tallygate-gateway-tool_calls', 'gateway\.events\.v1'),
           ('tallygate-gateway-catalogue', 'gateway\.events\.v1')
)
SELECT consumer_group, topic, partition_no, max(msg_offset) + 1 AS next_offset, count(*) AS archived_records,
       greatest(next_offset - min(msg_offset) - archived_records, 0) AS lost_records
FROM {{parts/envelopes}} JOIN consumers ON topic SIMILAR TO pattern
GROUP BY consumer_group, topic, partition_no
