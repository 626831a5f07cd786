SELECT * EXCLUDE (msg_time, waste_usd, over_bound) FROM {{parts/response_deliveries}} WHERE NOT over_bound
