SELECT * EXCLUDE (msg_time, family) FROM {{parts/offers}}
