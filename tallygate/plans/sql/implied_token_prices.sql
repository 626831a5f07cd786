WITH sums AS (
    SELECT vendor, model, model_pricing_version, count(*) AS requests,
           sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy, sum(x * c) AS xc, sum(y * c) AS yc
    FROM (SELECT *, prompt_tokens::DOUBLE AS x, completion_tokens::DOUBLE AS y, total_cost_usd AS c
          FROM stored_responses)
    WHERE model_pricing_version IS NOT NULL AND x + y + c IS NOT NULL GROUP BY ALL
)
SELECT vendor, model, model_pricing_version, requests,
       1e6 * (xc * yy - yc * xy) / determinant AS input_usd_per_million,
       1e6 * (yc * xx - xc * xy) / determinant AS output_usd_per_million
FROM (SELECT *, CASE WHEN xx * yy - xy * xy > 1e-6 * xx * yy THEN xx * yy - xy * xy END AS determinant FROM sums)
