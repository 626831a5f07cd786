WITH daily AS (
    SELECT event_time::DATE AS event_date, count(*) AS row_count, count(COLUMNS(*)) FROM stored_responses GROUP BY 1
), counts AS (
    UNPIVOT daily ON COLUMNS(* EXCLUDE (event_date, row_count)) INTO NAME column_name VALUE filled_count
)
SELECT today.*, today.filled_count / today.row_count AS fill_rate,
       prior.filled_count / prior.row_count AS previous_fill_rate
FROM counts today LEFT JOIN counts prior
    ON prior.column_name = today.column_name AND prior.event_date = today.event_date - 1
