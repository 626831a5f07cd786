SELECT * EXCLUDE (msg_time) FROM {{parts/sightings}}
