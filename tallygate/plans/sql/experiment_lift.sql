WITH arms AS (
    SELECT tenant_id, experiment_id, experiment_variant, count(clear_composite) AS n,
           avg(clear_composite) AS mean, var_samp(clear_composite) AS spread
    FROM stored_responses GROUP BY ALL HAVING n >= 2
)
SELECT tenant_id, experiment_id, v.experiment_variant, v.n AS variant_n, c.n AS control_n,
       v.mean AS variant_mean, c.mean AS control_mean, sqrt(v.spread / v.n + c.spread / c.n) AS std_error,
       std_error > 0 AND abs(v.mean - c.mean) > 1.96 * std_error AS significant
FROM arms v JOIN arms c USING (tenant_id, experiment_id)
WHERE v.experiment_variant <> 'control' AND c.experiment_variant = 'control'
