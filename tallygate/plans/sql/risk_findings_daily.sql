SELECT tenant_id, event_time::DATE AS event_date, count(*) AS requests,
       count(*) FILTER (assurance_inbound_count > 0 OR assurance_outbound_count > 0) AS flagged_requests,
       flagged_requests / requests AS flagged_share,
       coalesce(sum(COLUMNS('^assurance_(.*)_count$')), 0)::BIGINT AS "\1_findings",
       coalesce(sum(COLUMNS('^nist_(.*)')), 0)::BIGINT AS "\1"
FROM stored_responses GROUP BY tenant_id, event_date
