-- Seen arrivals at most a minute behind another bus at the same stop.
SELECT monitor_id, session_ms, trip_no, arrival_no, line_no, direction, stop_seq, t_ms,
    lag(monitor_id) OVER buses AS leader_id, t_ms - lag(t_ms) OVER buses AS gap_ms
FROM stop_arrivals
WHERE source = 'observed'
WINDOW buses AS (PARTITION BY line_no, direction, stop_seq ORDER BY t_ms, monitor_id, session_ms, trip_no, arrival_no)
QUALIFY leader_id <> monitor_id AND gap_ms <= 60000
