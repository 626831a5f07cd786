WITH daily AS (
    SELECT tenant_id, event_time::DATE AS event_date, coalesce(sum(billed), 0) AS billed_usd
    FROM {{parts/billed_responses}} GROUP BY ALL
), compared AS (
    SELECT today.*, sum(prior.billed_usd) FILTER (prior.event_date >= today.event_date - 7) / 7 AS baseline_usd
    FROM daily today JOIN daily prior ON prior.tenant_id = today.tenant_id AND prior.event_date < today.event_date
    GROUP BY today.tenant_id, today.event_date, today.billed_usd
    HAVING min(prior.event_date) <= today.event_date - 7
)
SELECT *, billed_usd / baseline_usd AS spike_ratio FROM compared
WHERE baseline_usd > 0 AND billed_usd > 3 * baseline_usd
