-- One row per finished trip.
SELECT monitor_id, session_ms, trip_no, line_no, direction, first_visit, last_visit, start_ms, end_ms
FROM trip_extents
