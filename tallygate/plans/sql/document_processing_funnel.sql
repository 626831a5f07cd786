WITH stages AS (
    SELECT tenant_id,
           min(event_time) FILTER (event_type = 'com.example.activity.document.uploaded') AS upload,
           list(event_time) FILTER (event_type = 'com.example.activity.document.processed') AS processings,
           list(event_time) FILTER (event_type = 'com.example.activity.document.indexed') AS indexings,
           max(event_time) FILTER (event_type = 'com.example.activity.document.failed') AS last_failure
    FROM stored_activity WHERE subject IS NOT NULL GROUP BY tenant_id, subject HAVING upload IS NOT NULL
), reached AS (
    SELECT *, list_min(list_filter(indexings, lambda instant: instant >= processing)) AS indexing
    FROM (SELECT *, list_min(list_filter(processings, lambda instant: instant >= upload)) AS processing FROM stages)
)
SELECT tenant_id, upload::DATE AS upload_date, count(*) AS uploaded, count(processing) AS processed,
       count(indexing) AS indexed, count(*) FILTER (last_failure >= upload) AS failed,
       avg(epoch_us(indexing) - epoch_us(upload)) / 1e6 AS mean_seconds_to_index
FROM reached GROUP BY ALL
