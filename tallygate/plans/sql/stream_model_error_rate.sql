SELECT window_start, vendor, model, count(*) AS requests, count(*) FILTER (http_status >= 400) AS errors,
       errors / requests AS error_rate, avg(end_to_end_ms) AS mean_latency_ms
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {{parts/first_responses}})
GROUP BY window_start, vendor, model
