-- Two successive arrivals of a trip whose stop numbers rise by one.
WITH pairs AS (
    SELECT *, lead(a) OVER (PARTITION BY monitor_id, session_ms, trip_no ORDER BY arrival_no) AS target
    FROM stop_arrivals a
)
SELECT monitor_id, session_ms, trip_no,
    row_number() OVER (PARTITION BY monitor_id, session_ms, trip_no ORDER BY arrival_no)::INT AS run_no,
    line_no, direction, stop_seq AS from_seq, stop_name AS from_stop, target.stop_name AS to_stop,
    t_ms AS from_ms, target.t_ms AS to_ms, target.t_ms - t_ms AS duration_ms,
    source = 'observed' AND target.source = 'observed' AS observed
FROM pairs
WHERE target.stop_seq = stop_seq::BIGINT + 1
