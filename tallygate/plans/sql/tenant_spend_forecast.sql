WITH daily AS (
    SELECT tenant_id, max(event_time::DATE) OVER () AS last_date, event_time::DATE - last_date AS x, billed
    FROM {{parts/billed_responses}}
), calendar AS (
    SELECT tenant_id, last_date, unnest(generate_series(min(x), 0)) AS x FROM daily GROUP BY tenant_id, last_date
), series AS (
    SELECT tenant_id, last_date, x, coalesce(sum(billed), 0) AS y
    FROM calendar LEFT JOIN daily USING (tenant_id, last_date, x) GROUP BY ALL
), fits AS (
    SELECT tenant_id, last_date, count(*)::INT AS history_days, unnest(generate_series(1, 7))::INT AS ahead,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS slope, avg(x) AS mean_x, avg(y) AS mean_y
    FROM series GROUP BY tenant_id, last_date
)
SELECT tenant_id, last_date + ahead AS forecast_date, history_days,
       CASE WHEN trend < 1e-9 THEN 0 ELSE trend END AS forecast_usd
FROM (SELECT *, mean_y + slope * (ahead - mean_x) AS trend FROM fits)
