SELECT tenant_id, model, count(*) AS requests, count(*) FILTER (cache_read_tokens > 0) AS hit_requests,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS uncached_tokens,
       coalesce(sum(cache_read_tokens), 0)::BIGINT AS read_tokens,
       coalesce(sum(cache_creation_tokens), 0)::BIGINT AS creation_tokens,
       coalesce(sum(cache_read_cost_usd), 0) AS read_usd, coalesce(sum(cache_creation_cost_usd), 0) AS creation_usd,
       read_tokens / nullif(uncached_tokens + read_tokens + creation_tokens, 0) AS hit_share
FROM stored_responses GROUP BY tenant_id, model
