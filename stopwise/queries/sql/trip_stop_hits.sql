-- A trip's hits on the first list whose stop numbers rise at every step but the last.
WITH lists AS (
    SELECT line_no, list(DISTINCT direction) AS directions FROM listed_stops GROUP BY line_no
), targets AS (
    SELECT line_no, direction AS list_no, cell, max(stop_seq) AS stop_seq, arg_max(stop_name, stop_seq) AS stop_name
    FROM listed_stops
    GROUP BY ALL
), touches AS (
    SELECT *,
        CASE WHEN NOT list_contains(directions, direction) THEN IF(list_no = 2, 'single', NULL)
            WHEN list_no = direction THEN 'direct'
            WHEN list_no = 1 - direction THEN 'reversed' END AS method
    FROM trip_points JOIN position_cells USING (lon, lat) JOIN lists USING (line_no) JOIN targets USING (line_no, cell)
    WINDOW attempt AS (PARTITION BY monitor_id, session_ms, trip_no, list_no ORDER BY point_no)
    QUALIFY stop_name IS DISTINCT FROM lead(stop_name) OVER attempt
), hits AS (
    SELECT *, row_number() OVER attempt AS hit_no,
        lead(stop_seq, 2) OVER attempt IS NOT NULL AND lead(stop_seq) OVER attempt <= stop_seq AS steps_back
    FROM touches
    WHERE method IS NOT NULL
    WINDOW attempt AS (PARTITION BY monitor_id, session_ms, trip_no, list_no ORDER BY point_no)
), fitting AS (
    SELECT * FROM hits QUALIFY NOT bool_or(steps_back) OVER (PARTITION BY monitor_id, session_ms, trip_no, list_no)
)
SELECT monitor_id, session_ms, trip_no, hit_no::INT AS hit_no, line_no, list_no AS direction, method,
    stop_seq, stop_name, t_ms
FROM fitting
QUALIFY method = min(method) OVER (PARTITION BY monitor_id, session_ms, trip_no)
