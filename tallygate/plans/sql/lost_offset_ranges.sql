SELECT feed, topic, partition_no, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(msg_time) OVER in_order AS time_before, msg_time AS time_after
FROM {{parts/envelopes}}
WINDOW in_order AS (PARTITION BY feed, topic, partition_no ORDER BY msg_offset, message_id)
QUALIFY missing_count > 0
