SELECT tenant_id, occurred_at::DATE AS event_date, count(*) AS calls,
       count(*) FILTER (observed_by = 'both') AS both_calls, count(*) FILTER (observed_by = 'proxy') AS proxy_only,
       count(*) FILTER (observed_by = 'gateway') AS gateway_only,
       count(*) FILTER (outcome = 'no_result') AS no_result_calls,
       count(*) FILTER (scan_skipped) AS scan_skipped_calls, count(*) - count(scan_skipped) AS scan_unknown_calls,
       median(round_trip_ms::DOUBLE - duration_ms) FILTER (observed_by = 'both') AS median_overhead_ms
FROM stored_tool_calls GROUP BY ALL
