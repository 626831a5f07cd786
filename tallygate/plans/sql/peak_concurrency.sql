WITH spans AS (
    SELECT vendor, event_time - to_milliseconds(end_to_end_ms) AS began, event_time AS ended
    FROM stored_responses WHERE end_to_end_ms > 0
), loads AS (
    SELECT *, (SELECT count(*) FROM spans other
               WHERE other.vendor IS NOT DISTINCT FROM this.vendor
                 AND other.began <= this.began AND this.began < other.ended) AS in_flight
    FROM spans this
)
SELECT vendor, date_trunc('hour', began) AS hour_start, count(*) AS started, max(in_flight) AS peak_in_flight,
       first(began ORDER BY in_flight DESC, began) AS peak_at
FROM loads GROUP BY ALL
