SELECT * FROM {{parts/envelopes}} WHERE feed = 'gateway' AND is_event
