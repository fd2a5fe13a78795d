-- An event at the end of every run, and at its start unless the previous run ended there.
WITH events AS (
    SELECT monitor_id, session_ms, trip_no, line_no, 2 * run_no AS place,
        from_stop AS prev_stop, to_stop AS stop_name, to_ms AS t_ms
    FROM link_runs
    UNION ALL
    SELECT monitor_id, session_ms, trip_no, line_no, 2 * run_no - 1, lag(from_stop, 1, '') OVER trip, from_stop, from_ms
    FROM link_runs
    WINDOW trip AS (PARTITION BY monitor_id, session_ms, trip_no ORDER BY run_no)
    QUALIFY from_stop IS DISTINCT FROM lag(to_stop) OVER trip
)
SELECT monitor_id, session_ms, trip_no,
    row_number() OVER (PARTITION BY monitor_id, session_ms, trip_no ORDER BY place)::INT AS event_no,
    line_no, prev_stop, stop_name, t_ms
FROM events
